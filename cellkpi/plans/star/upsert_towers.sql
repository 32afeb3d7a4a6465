-- The stored towers after each cell has taken its latest listing.
WITH winners AS (
    SELECT *, to_json((radio, mcc, mnc, lac, cid)) AS cell
    FROM ${named_listings}
    QUALIFY row_number() OVER (
        PARTITION BY cell ORDER BY updated_at DESC NULLS LAST, source_name DESC, src_ord DESC
    ) = 1
), stored AS (
    SELECT *, to_json((radio, mcc, mnc, lac, cid)) AS cell FROM wh_towers
)
SELECT tower_id, radio, mcc, mnc, lac, cid, longitude, latitude, range_m, operator_name, circle,
       change_type
FROM (
    SELECT *, 'unchanged' AS change_type FROM stored ANTI JOIN winners USING (cell)
    UNION ALL BY NAME
    SELECT w.* REPLACE (s.tower_id AS tower_id),
           if((w.longitude, w.latitude, w.range_m, w.operator_name, w.circle) IS DISTINCT FROM
              (s.longitude, s.latitude, s.range_m, s.operator_name, s.circle),
              'updated', 'unchanged') AS change_type
    FROM stored s JOIN winners w ON s.cell = w.cell
    UNION ALL BY NAME
    SELECT * REPLACE (
               (SELECT coalesce(max(tower_id), 0) FROM stored)
               + row_number() OVER (ORDER BY source_name, src_ord) AS tower_id
           ),
           'inserted' AS change_type
    FROM winners ANTI JOIN stored USING (cell)
)
