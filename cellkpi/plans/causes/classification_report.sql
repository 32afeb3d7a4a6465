-- Precision, recall and F1 per cause, their means, and accuracy.
WITH causes AS MATERIALIZED (
    SELECT actual_cause AS row_name, readings AS hits,
           sum(readings) OVER (PARTITION BY actual_cause)::BIGINT AS support,
           coalesce(hits / nullif(sum(readings) OVER (PARTITION BY predicted_cause), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM ${confusion_matrix}
    QUALIFY actual_cause = predicted_cause
)
SELECT row_name, p AS precision_score, r AS recall_score, f AS f1_score, support FROM causes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM causes
UNION ALL
SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM causes
UNION ALL
SELECT 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT FROM causes
