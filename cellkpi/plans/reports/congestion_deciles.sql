-- Every loaded reading's position and decile, the highest load first.
SELECT reading_id, tower_id, prb_utilization,
       row_number() OVER by_load AS load_position, ntile(10) OVER by_load AS congestion_decile
FROM wh_readings
WHERE prb_utilization IS NOT NULL
WINDOW by_load AS (ORDER BY prb_utilization DESC, reading_id)
