-- Switches between each directed pair of towers.
WITH steps AS (
    SELECT user_id, lag(source_tower_id) OVER by_time AS from_tower_id,
           source_tower_id AS to_tower_id, rsrp_proxy - lag(rsrp_proxy) OVER by_time AS change
    FROM ${clean_calls}
    WHERE user_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY ts, src_ord)
)
SELECT from_tower_id, to_tower_id, count(*) AS switches, count(DISTINCT user_id) AS user_count,
       avg(change) AS avg_signal_change
FROM steps
WHERE from_tower_id <> to_tower_id
GROUP BY ALL
