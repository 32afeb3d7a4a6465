-- Every timed call of a user, with the tower of the call before.
SELECT src_ord, user_id, ts, source_tower_id,
       lag(source_tower_id) OVER (PARTITION BY user_id ORDER BY ts, src_ord) AS prev_tower_id,
       if(source_tower_id = prev_tower_id, 0, 1)::BIGINT AS is_handover
FROM ${clean_calls}
WHERE user_id IS NOT NULL
