-- Readings, mean load and mean SINR per operator and hour.
SELECT operator_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
       avg(prb_utilization) AS avg_prb, avg(sinr_proxy) AS avg_sinr
FROM wh_readings
GROUP BY ALL
