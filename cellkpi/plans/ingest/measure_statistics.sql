-- Count, mean, deviation and range of bandwidth and of the seven measures.
WITH measured AS (
    SELECT 'rf_signals' AS source_name, 'bandwidth' AS column_name, bandwidth AS raw
    FROM rf_signals
    UNION ALL
    SELECT 'wh_readings', column_name, raw
    FROM wh_readings
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        rsrp_proxy, sinr_proxy, prb_utilization, handover_rate,
        distance_to_tower, call_duration, attenuation
    ))
)
SELECT source_name, column_name, count(x) AS value_count, avg(x) AS mean_value,
       stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, if(isnan(raw), NULL, raw) AS x FROM measured)
GROUP BY ALL
