-- Every tower's mean and peak hourly call-drop score.
WITH hours AS (
    SELECT tower_id, date_trunc('hour', ts) AS hour_start,
           avg(prb_utilization) AS prb, avg(sinr_proxy) AS sinr
    FROM wh_readings
    WHERE prb_utilization IS NOT NULL AND sinr_proxy IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *, if(high = low, 0, (sinr - low) / (high - low)) AS s,
           least(greatest(0.6 * prb / 100 + 0.4 * (1 - s), 0), 1) AS score
    FROM (SELECT *, min(sinr) OVER () AS low, max(sinr) OVER () AS high FROM hours)
)
SELECT tower_id, count(*) AS observed_hours, avg(score) AS avg_drop_prob,
       max(score) AS peak_drop_prob, first(hour_start ORDER BY score DESC, hour_start) AS peak_hour
FROM scored
GROUP BY tower_id
