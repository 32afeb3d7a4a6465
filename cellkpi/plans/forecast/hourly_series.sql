-- Each operator's hourly load and SINR, with empty hours filled.
WITH observed AS (
    SELECT operator_id, date_trunc('hour', ts) AS hour_start, count(*) AS counted,
           avg(prb_utilization) AS prb, avg(sinr_proxy) AS sinr
    FROM wh_readings
    GROUP BY ALL
), hours AS (
    SELECT operator_id,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM observed
    GROUP BY operator_id
)
SELECT operator_id, hour_start, coalesce(counted, 0) AS readings,
       coalesce(prb, avg(prb) OVER same_hour, avg(prb) OVER series) AS prb_utilization,
       coalesce(sinr, avg(sinr) OVER same_hour, avg(sinr) OVER series) AS sinr_proxy,
       prb IS NULL OR sinr IS NULL AS is_filled
FROM hours LEFT JOIN observed USING (operator_id, hour_start)
WINDOW series AS (PARTITION BY operator_id),
       same_hour AS (PARTITION BY operator_id, hour(hour_start))
