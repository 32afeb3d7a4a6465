-- Per circle, the correlation of its towers' handover rates and congestion shares.
WITH towers AS (
    SELECT circle, tower_id, avg(handover_rate) AS handover,
           avg((degradation_cause = 'congestion')::INT) AS congestion
    FROM wh_readings JOIN wh_towers USING (tower_id)
    GROUP BY ALL
)
SELECT circle, count(*) AS towers, avg(handover) AS avg_handover,
       avg(congestion) AS avg_congestion_share,
       CASE WHEN count(DISTINCT round(handover, 9)) > 1 AND count(DISTINCT round(congestion, 9)) > 1
            THEN corr(handover, congestion) END AS correlation
FROM towers
GROUP BY circle
