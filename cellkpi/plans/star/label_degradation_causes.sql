-- The first cause rule that holds for each reading.
SELECT reading_id,
       CASE WHEN distance_to_tower > 6 AND rsrp_proxy < -100 THEN 1
            WHEN interference_type <> 'None' AND sinr_proxy < 15 THEN 2
            WHEN prb_utilization > 60 AND call_duration > 800 THEN 3
            WHEN attenuation > 12 AND distance_to_tower < 4 THEN 4
            WHEN prb_utilization > 50 THEN 5
            ELSE 6
       END::BIGINT AS rule_no,
       ['distance', 'interference', 'congestion', 'hardware_fault', 'congestion', 'distance']
           [rule_no] AS rule_cause,
       rule_cause <> degradation_cause AS label_differs
FROM wh_readings
