-- The operator dimension.
SELECT operator_name, circle, row_number() OVER (ORDER BY min(tower_id)) AS operator_id
FROM ${named_listings}
GROUP BY operator_name, circle
