-- Every tower's place and readings per cause.
SELECT tower_id, degradation_cause, latitude, longitude, operator_name, circle,
       count(reading_id) AS readings
FROM wh_towers LEFT JOIN wh_readings USING (tower_id)
GROUP BY ALL
