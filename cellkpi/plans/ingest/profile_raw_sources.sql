-- Shape, type and missing values of every column of the raw sources.
WITH cells AS (
    SELECT 'calls' AS source_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM calls)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'towers_404', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM towers_404)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'towers_405', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM towers_405)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'operator_codes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operator_codes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rf_signals', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rf_signals)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), types AS (
    SELECT 'calls' AS source_name, column_name, column_type FROM (DESCRIBE calls)
    UNION ALL SELECT 'towers_404', column_name, column_type FROM (DESCRIBE towers_404)
    UNION ALL SELECT 'towers_405', column_name, column_type FROM (DESCRIBE towers_405)
    UNION ALL SELECT 'operator_codes', column_name, column_type FROM (DESCRIBE operator_codes)
    UNION ALL SELECT 'rf_signals', column_name, column_type FROM (DESCRIBE rf_signals)
)
SELECT source_name, column_name,
       replace(lower(any_value(column_type)), 'varchar', 'string') AS column_type,
       count(*) AS row_count,
       count(*) OVER (PARTITION BY source_name) AS column_count,
       count(*) FILTER (
           coalesce(cell, '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
       ) AS missing_count
FROM cells JOIN types USING (source_name, column_name)
WHERE column_name <> 'src_ord'
GROUP BY source_name, column_name
