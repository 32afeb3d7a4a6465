-- Each user's handover rate and last call.
SELECT user_id, count(*) AS call_count, sum(is_handover)::BIGINT AS handovers,
       avg(is_handover) AS handover_rate, max(ts) AS last_ts,
       last(source_tower_id ORDER BY ts, src_ord) AS last_tower_id
FROM ${handover_flags}
GROUP BY user_id
