-- Load, SINR and call-drop score of each operator, scaled to 0..1.
SELECT operator_id, hour_start,
       (COLUMNS('^scaled_.*') - min(COLUMNS('^scaled_.*')) OVER series) / coalesce(nullif(
           max(COLUMNS('^scaled_.*')) OVER series - min(COLUMNS('^scaled_.*')) OVER series, 0
       ), 1) AS "\0"
FROM (
    SELECT operator_id, hour_start, prb_utilization AS scaled_prb, sinr_proxy AS scaled_sinr,
           call_drop_prob AS scaled_drop
    FROM ${call_drop_scores}
)
WINDOW series AS (PARTITION BY operator_id)
