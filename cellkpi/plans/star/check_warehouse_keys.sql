-- Per foreign key, the readings with and without a dimension row, and the unused dimension rows.
WITH used AS (
    SELECT key_column, id, count(*) AS readings
    FROM wh_readings UNPIVOT (id FOR key_column IN (tower_id, operator_id, date_id, env_id))
    GROUP BY ALL
), listed AS (
    SELECT 'tower_id' AS key_column, tower_id AS id FROM wh_towers
    UNION ALL SELECT 'operator_id', operator_id FROM wh_operators
    UNION ALL SELECT 'date_id', date_id FROM wh_dates
    UNION ALL SELECT 'env_id', env_id FROM wh_environments
)
SELECT key_column,
       coalesce(sum(readings) FILTER (listed.id IS NOT NULL), 0)::BIGINT AS matched_readings,
       coalesce(sum(readings) FILTER (listed.id IS NULL), 0)::BIGINT AS orphan_readings,
       count(*) FILTER (listed.id IS NULL) AS orphan_ids,
       count(listed.id) AS dimension_rows,
       count(*) FILTER (readings IS NULL) AS unused_rows
FROM used FULL JOIN listed USING (key_column, id)
GROUP BY key_column
