-- Readings per cause.
SELECT degradation_cause, count(*) AS readings, count(*) / sum(count(*)) OVER () AS share
FROM wh_readings
GROUP BY degradation_cause
