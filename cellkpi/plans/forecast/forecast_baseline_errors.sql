-- Each operator's test errors under two simple forecasts.
WITH guesses AS (
    SELECT w.operator_id, target, split_name, scaled_drop AS previous_day,
           avg(target) FILTER (split_name = 'train') OVER (PARTITION BY w.operator_id)
               AS training_mean
    FROM ${chronological_split} w
    JOIN ${scale_series} s
        ON w.operator_id = s.operator_id AND hour_start = target_hour - INTERVAL 24 HOUR
    QUALIFY split_name = 'test' AND training_mean IS NOT NULL
)
SELECT operator_id, baseline, count(*) AS test_windows,
       avg((guess - target) ** 2) AS mse, avg(abs(guess - target)) AS mae
FROM guesses UNPIVOT (guess FOR baseline IN (previous_day, training_mean))
GROUP BY ALL
