-- Each operator's 24-hour histories, with the score 24 hours after each.
WITH series AS (
    SELECT operator_id, min(hour_start) AS first_hour,
           list([scaled_prb, scaled_sinr, scaled_drop] ORDER BY hour_start) AS hours
    FROM ${scale_series}
    GROUP BY operator_id
    HAVING count(scaled_prb + scaled_sinr + scaled_drop) = count(*)
)
SELECT operator_id, window_no,
       first_hour + to_hours(window_no) AS start_hour,
       first_hour + to_hours(window_no + 47) AS target_hour,
       hours[window_no + 1:window_no + 24] AS history,
       hours[window_no + 48][3] AS target
FROM (SELECT *, unnest(range(len(hours) - 48)) AS window_no FROM series)
