-- Every reading's measures as an array and its cause as a number.
SELECT reading_id,
       [rsrp_proxy, sinr_proxy, prb_utilization, handover_rate,
        distance_to_tower, call_duration, attenuation] AS features,
       degradation_cause,
       dense_rank() OVER (ORDER BY degradation_cause) - 1 AS label_index,
       count(*) OVER (PARTITION BY degradation_cause) AS class_size
FROM wh_readings
