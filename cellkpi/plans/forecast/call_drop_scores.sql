-- The call-drop score of every hour of each operator.
SELECT operator_id, hour_start, prb_utilization, sinr_proxy,
       CASE WHEN raw < 0 THEN 0 WHEN raw > 1 THEN 1 ELSE raw END AS call_drop_prob
FROM (
    SELECT *, min(sinr_proxy) OVER series AS low, max(sinr_proxy) OVER series AS high,
           (sinr_proxy - low) / if(high > low, high - low, 1) AS s,
           0.6 * prb_utilization / 100 + 0.4 * (1 - s) AS raw
    FROM ${hourly_series}
    WINDOW series AS (PARTITION BY operator_id)
)
