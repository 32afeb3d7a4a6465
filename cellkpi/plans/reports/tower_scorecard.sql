-- Every tower's means, main cause, signal rank and health label.
SELECT tower_id, count(*) AS readings, avg(rsrp_proxy) AS avg_rsrp, avg(sinr_proxy) AS avg_sinr,
       avg(prb_utilization) AS avg_prb, avg(handover_rate) AS avg_handover,
       first(degradation_cause ORDER BY alike DESC, degradation_cause) AS main_cause,
       rank() OVER (ORDER BY round(avg_rsrp, 9) NULLS LAST) AS signal_rank,
       CASE WHEN round(avg_rsrp, 9) < -100 AND round(avg_sinr, 9) < 15 THEN 'Poor coverage zone'
            WHEN round(avg_prb, 9) > 60 THEN 'Congested tower'
            WHEN round(avg_handover, 9) > 0.6 THEN 'High mobility zone'
            ELSE 'Healthy tower'
       END AS health_label
FROM (SELECT *, count(*) OVER (PARTITION BY tower_id, degradation_cause) AS alike FROM wh_readings)
GROUP BY tower_id
