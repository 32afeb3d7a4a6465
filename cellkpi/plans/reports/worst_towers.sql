-- The 20 towers with the lowest mean RSRP.
WITH towers AS (
    SELECT tower_id, avg(rsrp_proxy) AS rsrp, avg(sinr_proxy) AS sinr, count(*) AS total_readings
    FROM wh_readings
    GROUP BY ALL
)
SELECT tower_id,
       round(rsrp::DECIMAL(38, 10), 2)::DOUBLE AS avg_rsrp,
       round(sinr::DECIMAL(38, 10), 2)::DOUBLE AS avg_sinr,
       total_readings,
       rank() OVER (ORDER BY rsrp NULLS LAST) AS worst_signal_rank
FROM towers
ORDER BY rsrp NULLS LAST, tower_id
LIMIT 20
