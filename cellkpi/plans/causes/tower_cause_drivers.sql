-- Each tower's most often predicted cause and the measure with the highest mean push towards it.
WITH pushes AS (
    SELECT tower_id, cause, name[6:] AS feature, count(*) AS cause_readings, avg(shap) AS push
    FROM (
        SELECT * FROM ${shap_values}
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY margin DESC, cause) = 1
    ) UNPIVOT (shap FOR name IN (COLUMNS('^shap_')))
    JOIN wh_readings USING (reading_id)
    GROUP BY ALL
)
SELECT tower_id, readings, cause AS main_cause, cause_readings,
       feature AS top_feature, push AS top_shap
FROM pushes
JOIN (SELECT tower_id, count(*) AS readings FROM wh_readings GROUP BY ALL) USING (tower_id)
QUALIFY row_number() OVER (
    PARTITION BY tower_id ORDER BY cause_readings DESC, cause, round(push, 9) DESC, feature
) = 1
