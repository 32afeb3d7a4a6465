-- Readings and mean measures per tower and day.
SELECT tower_id, ts::DATE AS full_date, count(*) AS readings, avg(rsrp_proxy) AS avg_rsrp,
       avg(sinr_proxy) AS avg_sinr, avg(prb_utilization) AS avg_prb
FROM wh_readings
GROUP BY ALL
