-- Each operator's readings by cause.
SELECT operator_name, degradation_cause, cause_count,
       round((100 * cause_count / sum(cause_count) OVER (PARTITION BY operator_name))
             ::DECIMAL(38, 10), 2)::DOUBLE AS pct_of_operator_issues
FROM (
    SELECT operator_name, degradation_cause, count(*) AS cause_count
    FROM wh_readings JOIN wh_operators USING (operator_id)
    GROUP BY ALL
)
ORDER BY operator_name, cause_count DESC, degradation_cause
