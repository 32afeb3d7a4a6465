-- Twenty assignments of Lloyd's algorithm, started from the mean of each cause.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, [z_rsrp, z_sinr, z_prb, z_handover] AS point
    FROM ${standardize_features} JOIN wh_readings USING (reading_id)
), centers AS (
    SELECT 1 AS step, degradation_cause AS start_cause,
           [avg(z_rsrp), avg(z_sinr), avg(z_prb), avg(z_handover)] AS center
    FROM points
    GROUP BY degradation_cause
    UNION ALL
    SELECT step + 1, start_cause, coalesce(moved, center)
    FROM centers LEFT JOIN (
        SELECT start_cause, [avg(z_rsrp), avg(z_sinr), avg(z_prb), avg(z_handover)] AS moved
        FROM (
            SELECT DISTINCT ON (reading_id) * FROM points, centers
            ORDER BY list_distance(point, center), start_cause
        )
        GROUP BY start_cause
    ) USING (start_cause)
    WHERE step < 20
), final AS (
    SELECT * FROM centers WHERE step = 20
)
SELECT start_cause, count(reading_id) AS readings,
       count(*) FILTER (degradation_cause = start_cause) AS same_cause_readings,
       avg(rsrp_proxy) AS avg_rsrp, avg(sinr_proxy) AS avg_sinr,
       avg(prb_utilization) AS avg_prb, avg(handover_rate) AS avg_handover
FROM final LEFT JOIN (
    SELECT DISTINCT ON (reading_id) * FROM points, final
    ORDER BY list_distance(point, center), start_cause
) USING (start_cause)
GROUP BY start_cause
