-- Mean absolute Shapley value and rank of each measure, per cause and over all causes.
WITH means AS MATERIALIZED (
    SELECT cause, name[6:] AS feature, avg(abs(shap)) AS mean_abs_shap
    FROM ${shap_values} UNPIVOT (shap FOR name IN (COLUMNS('^shap_')))
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY cause ORDER BY round(mean_abs_shap, 9) DESC) AS feature_rank
FROM (
    SELECT * FROM means
    UNION ALL
    SELECT 'all', feature, avg(mean_abs_shap) FROM means GROUP BY feature
)
