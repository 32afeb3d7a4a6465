-- Shapley values per cause, measure and twentieth of that measure's range.
WITH measured AS (
    SELECT reading_id, feature, features[place] AS x,
           min(x) OVER (PARTITION BY feature) AS low, max(x) OVER (PARTITION BY feature) AS high
    FROM ${encode_training_rows}, ${model_features}
)
SELECT cause, feature,
       CASE WHEN x = low THEN 1 WHEN x = high THEN 20
            ELSE floor((x - low) / (high - low) * 20) + 1 END::BIGINT AS value_band,
       count(*) AS readings, avg(x) AS avg_value,
       min(shap) AS min_shap, avg(shap) AS avg_shap, max(shap) AS max_shap
FROM ${shap_values} UNPIVOT (shap FOR name IN (COLUMNS('^shap_'))) s
JOIN measured m ON s.reading_id = m.reading_id AND name = 'shap_' || feature
GROUP BY ALL
