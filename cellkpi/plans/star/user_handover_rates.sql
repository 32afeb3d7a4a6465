-- Each user's share of calls that are handovers.
SELECT user_id, count(*) AS call_count, sum(is_handover)::BIGINT AS handovers,
       avg(is_handover) AS handover_rate
FROM ${handover_flags}
GROUP BY user_id
