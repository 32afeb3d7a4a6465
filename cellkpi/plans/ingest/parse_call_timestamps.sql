-- Every call's time, day, hour and weekday.
SELECT src_ord, ts, ts::DATE AS full_date, hour(ts) AS hour_of_day, dayname(ts) AS day_of_week
FROM (SELECT src_ord, ${time_of_text} AS ts FROM calls)
