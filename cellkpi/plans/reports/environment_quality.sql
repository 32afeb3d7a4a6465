-- Mean measures and the commonest cause per environment.
SELECT environment_type, count(*) AS total_calls,
       round(avg(rsrp_proxy)::DECIMAL(38, 10), 2)::DOUBLE AS avg_rsrp,
       round(avg(sinr_proxy)::DECIMAL(38, 10), 2)::DOUBLE AS avg_sinr,
       round(avg(distance_to_tower)::DECIMAL(38, 10), 2)::DOUBLE AS avg_distance_km,
       first(degradation_cause ORDER BY alike DESC, degradation_cause) AS most_common_cause
FROM (
    SELECT *, count(*) OVER (PARTITION BY environment_type, degradation_cause) AS alike
    FROM wh_readings JOIN wh_environments USING (env_id)
)
GROUP BY ALL
ORDER BY avg_rsrp NULLS LAST, environment_type NULLS FIRST
