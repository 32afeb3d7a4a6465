-- Counts and percentages of causes per circle and operator.
SELECT circle, operator_name, degradation_cause, count(*) AS cause_count,
       round((100 * count(*) / sum(count(*)) OVER (PARTITION BY circle, operator_name))
             ::DECIMAL(38, 10), 2)::DOUBLE AS pct_of_issues,
       max(ts) AS last_ts
FROM wh_readings JOIN wh_operators USING (operator_id)
GROUP BY circle, operator_name, degradation_cause
