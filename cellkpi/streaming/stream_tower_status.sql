-- Each tower's latest reading and its predicted cause.
SELECT tower_id, count(*) OVER (PARTITION BY tower_id) AS readings,
       reading_id AS last_reading_id, ts AS last_ts, predicted_cause,
       rsrp_proxy AS last_rsrp, sinr_proxy AS last_sinr
FROM wh_readings JOIN ${predict_causes} USING (reading_id)
QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY ts DESC, reading_id DESC) = 1
