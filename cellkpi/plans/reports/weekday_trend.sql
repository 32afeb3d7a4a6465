-- Mean SINR and load per weekday, beside the SINR of the weekday before.
WITH weekdays AS (
    SELECT day_of_week, count(*) AS total_readings,
           round(avg(sinr_proxy)::DECIMAL(38, 10), 2)::DOUBLE AS avg_sinr,
           round(avg(prb_utilization)::DECIMAL(38, 10), 2)::DOUBLE AS avg_prb,
           min(date_id) AS first_id
    FROM wh_readings JOIN wh_dates USING (date_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (first_id), lag(avg_sinr) OVER (ORDER BY first_id) AS prev_day_sinr
FROM weekdays
ORDER BY first_id
