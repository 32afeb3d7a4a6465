-- The 50 readings with the highest load.
SELECT reading_id, placed.tower_id, placed.prb_utilization, call_duration, congestion_decile
FROM ${congestion_deciles} placed JOIN wh_readings USING (reading_id)
WHERE load_position <= 50
ORDER BY load_position
