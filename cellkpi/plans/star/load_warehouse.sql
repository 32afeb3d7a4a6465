-- Shape, nulls and id range of the five warehouse tables.
WITH loaded AS (
    SELECT 'dim_tower' AS table_name, tower_id AS id, to_json(t) AS cells FROM wh_towers t
    UNION ALL SELECT 'dim_operator', operator_id, to_json(t) FROM wh_operators t
    UNION ALL SELECT 'dim_date', date_id, to_json(t) FROM wh_dates t
    UNION ALL SELECT 'dim_environment', env_id, to_json(t) FROM wh_environments t
    UNION ALL SELECT 'fact_rf_readings', reading_id, to_json(t) FROM wh_readings t
)
SELECT table_name, count(*) AS rows_loaded, max(len(kinds)) AS column_count,
       sum(len(list_filter(kinds, lambda kind: kind = 'NULL')))::BIGINT AS null_cells,
       min(id) AS min_id, max(id) AS max_id
FROM (SELECT *, json_type(cells, '$.*') AS kinds FROM loaded)
GROUP BY table_name
