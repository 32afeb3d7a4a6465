-- The date dimension.
SELECT full_date, row_number() OVER (ORDER BY min(src_ord)) AS date_id,
       12::BIGINT AS hour_of_day, day_of_week
FROM ${parse_call_timestamps}
WHERE ts IS NOT NULL
GROUP BY full_date, day_of_week
