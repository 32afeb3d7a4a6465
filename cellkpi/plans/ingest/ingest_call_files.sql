-- Every record of the delivered files, typed or with the reason for rejecting it.
WITH judged AS (
    SELECT *,
           CASE WHEN too_many_fields THEN 'too_many_fields'
                WHEN bool_or(field IS NOT NULL AND CASE
                    WHEN column_name IN ('User ID', 'Tower ID') THEN NOT is_integer
                    WHEN column_name IN ('Signal Strength (dBm)', 'SNR', 'Call Duration (s)',
                                         'Distance to Tower (km)', 'Attenuation')
                        THEN NOT is_decimal
                END) OVER (PARTITION BY line_id) THEN 'bad_number'
           END AS reject_reason
    FROM ${delivered_fields}
    WHERE NOT is_header
)
SELECT line_id, file_name,
       max(kept) FILTER (column_name = 'Timestamp') AS ts_text,
       max(kept) FILTER (column_name = 'User ID')::BIGINT AS user_id,
       max(kept) FILTER (column_name = 'Tower ID')::BIGINT AS source_tower_id,
       max(kept) FILTER (column_name = 'Signal Strength (dBm)')::DOUBLE AS signal_dbm,
       max(kept) FILTER (column_name = 'SNR')::DOUBLE AS snr,
       max(kept) FILTER (column_name = 'Call Duration (s)')::DOUBLE AS call_duration,
       max(kept) FILTER (column_name = 'Distance to Tower (km)')::DOUBLE AS distance_to_tower,
       max(kept) FILTER (column_name = 'Attenuation')::DOUBLE AS attenuation,
       max(kept) FILTER (column_name = 'Environment') AS environment_type,
       max(kept) FILTER (column_name = 'Call Type') AS call_type,
       max(kept) FILTER (column_name = 'Incoming/Outgoing') AS call_direction,
       reject_reason
FROM (SELECT *, CASE WHEN reject_reason IS NULL THEN field END AS kept FROM judged)
GROUP BY line_id, file_name, reject_reason
