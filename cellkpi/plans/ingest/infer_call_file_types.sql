-- The narrowest type and the missing values of every column of every delivered file.
SELECT file_name, column_no, column_name,
       CASE WHEN count(*) FILTER (has_value) = 0 THEN NULL
            WHEN bool_and(is_integer) FILTER (has_value) THEN 'bigint'
            WHEN bool_and(is_decimal) FILTER (has_value) THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       count(*) FILTER (counts) AS record_count,
       count(*) FILTER (counts AND field IS NULL) AS missing_count
FROM (
    SELECT *, NOT is_header AND NOT too_many_fields AS counts,
           counts AND field IS NOT NULL AS has_value
    FROM ${delivered_fields}
)
GROUP BY file_name, column_no, column_name
