-- The texts in delivered files that their column cannot read, and where each first occurs.
WITH call_columns (header, name, kind) AS (
    VALUES ('Timestamp', 'ts_text', 'time'),
           ('User ID', 'user_id', 'id'),
           ('Tower ID', 'source_tower_id', 'id'),
           ('Signal Strength (dBm)', 'signal_dbm', 'measure'),
           ('SNR', 'snr', 'measure'),
           ('Call Duration (s)', 'call_duration', 'measure'),
           ('Distance to Tower (km)', 'distance_to_tower', 'measure'),
           ('Attenuation', 'attenuation', 'measure')
)
SELECT name AS column_name, field AS bad_text, count(*) AS occurrences,
       count(DISTINCT file_name) AS file_count, min(line_id) AS first_line_id
FROM (SELECT *, field AS ts_text FROM ${delivered_fields}) cells
JOIN call_columns ON header = cells.column_name
WHERE NOT is_header AND NOT too_many_fields AND field IS NOT NULL
  AND CASE kind WHEN 'id' THEN NOT is_integer
                WHEN 'measure' THEN NOT is_decimal
                ELSE ${time_of_text} IS NULL END
GROUP BY name, field
