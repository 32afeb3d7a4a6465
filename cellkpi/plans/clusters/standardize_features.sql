-- Standard scores of the four clustering measures, for the readings that have them all.
SELECT reading_id,
       coalesce((COLUMNS('^z_.*') - avg(COLUMNS('^z_.*')) OVER ())
                / nullif(stddev_pop(COLUMNS('^z_.*')) OVER (), 0), 0) AS "\0"
FROM (
    SELECT reading_id, rsrp_proxy AS z_rsrp, sinr_proxy AS z_sinr,
           prb_utilization AS z_prb, handover_rate AS z_handover
    FROM wh_readings
)
WHERE COLUMNS(*) IS NOT NULL
