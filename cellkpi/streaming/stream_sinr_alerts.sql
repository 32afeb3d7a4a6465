-- The hours whose mean SINR lies beyond three deviations of their operator's hourly means.
WITH hours AS (
    SELECT operator_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
           avg(sinr_proxy) AS avg_sinr
    FROM wh_readings
    WHERE sinr_proxy IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(avg_sinr) OVER series - 3 * stddev_samp(avg_sinr) OVER series AS lower_limit,
       avg(avg_sinr) OVER series + 3 * stddev_samp(avg_sinr) OVER series AS upper_limit
FROM hours
WINDOW series AS (PARTITION BY operator_id)
QUALIFY lower_limit < upper_limit AND avg_sinr NOT BETWEEN lower_limit AND upper_limit
