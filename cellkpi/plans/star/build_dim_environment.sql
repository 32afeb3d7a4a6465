-- The environment dimension.
SELECT environment_type, row_number() OVER (ORDER BY min(src_ord)) AS env_id
FROM ${clean_calls}
GROUP BY environment_type
