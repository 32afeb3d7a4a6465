-- Readings per pair of stored and predicted cause.
WITH counts AS MATERIALIZED (
    SELECT degradation_cause AS actual_cause, predicted_cause, count(*) AS readings
    FROM wh_readings JOIN ${predict_causes} USING (reading_id)
    GROUP BY ALL
), classes AS (
    SELECT actual_cause AS cause FROM counts UNION SELECT predicted_cause FROM counts
)
SELECT actual_cause, predicted_cause, coalesce(readings, 0) AS readings
FROM (SELECT a.cause AS actual_cause, p.cause AS predicted_cause FROM classes a, classes p)
LEFT JOIN counts USING (actual_cause, predicted_cause)
