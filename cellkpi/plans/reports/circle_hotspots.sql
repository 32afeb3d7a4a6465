-- The 15 pairs of circle and operator with the most readings.
SELECT circle, operator_name, count(*) AS total_issues,
       count(*) FILTER (degradation_cause = 'interference') AS interference_issues,
       count(*) FILTER (degradation_cause = 'congestion') AS congestion_issues,
       count(*) FILTER (degradation_cause = 'distance') AS distance_issues,
       count(*) FILTER (degradation_cause = 'hardware_fault') AS hardware_issues
FROM wh_readings JOIN wh_operators USING (operator_id)
GROUP BY ALL
ORDER BY total_issues DESC, circle, operator_name
LIMIT 15
