-- Every reading with the attributes of its dimensions.
SELECT reading_id, tower_id, latitude, longitude, radio, o.operator_name, o.circle,
       full_date, day_of_week, environment_type,
       rsrp_proxy, sinr_proxy, prb_utilization, degradation_cause
FROM wh_readings
LEFT JOIN wh_towers USING (tower_id)
LEFT JOIN wh_operators o USING (operator_id)
LEFT JOIN wh_dates USING (date_id)
LEFT JOIN wh_environments USING (env_id)
