-- One row per non-empty line of a call file and column of that file's header.
WITH split AS (
    SELECT line_id, file_name, line_text,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
           ) AS fields
    FROM call_file_lines
), headers AS (
    SELECT file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS header
    FROM split
    GROUP BY file_name
), cells AS (
    SELECT *, unnest(generate_series(1, len(header))) AS column_no
    FROM split JOIN headers USING (file_name)
    WHERE line_text <> '' OR line_id = header_id
)
SELECT line_id, file_name, column_no, header[column_no] AS column_name,
       line_id = header_id AS is_header,
       len(fields) > len(header) AS too_many_fields,
       CASE WHEN fields[column_no]
                 NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN fields[column_no] END AS field,
       regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_integer,
       regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_decimal
FROM cells
