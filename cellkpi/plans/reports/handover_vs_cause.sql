-- Readings and mean load by handover bucket and cause.
WITH buckets (handover_bucket, lowest_rate) AS (
    VALUES ('Low (<30%)', '-Infinity'::DOUBLE), ('Medium (30-60%)', 0.3), ('High (>60%)', 0.6)
)
SELECT handover_bucket, degradation_cause, count(*) AS occurrences,
       round(avg(prb_utilization)::DECIMAL(38, 10), 2)::DOUBLE AS avg_prb_utilization
FROM wh_readings ASOF JOIN buckets ON handover_rate >= lowest_rate
GROUP BY ALL
ORDER BY handover_bucket, occurrences DESC, degradation_cause
