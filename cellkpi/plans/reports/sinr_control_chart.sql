-- The network's daily mean SINR with three-sigma limits.
WITH days AS (
    SELECT ts::DATE AS full_date, count(*) AS readings, avg(sinr_proxy) AS avg_sinr
    FROM wh_readings
    WHERE sinr_proxy IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(avg_sinr) OVER () AS center_line,
       center_line - 3 * stddev_samp(avg_sinr) OVER () AS lower_limit,
       center_line + 3 * stddev_samp(avg_sinr) OVER () AS upper_limit,
       count(DISTINCT avg_sinr) OVER () > 1
           AND avg_sinr NOT BETWEEN lower_limit AND upper_limit AS out_of_control
FROM days
