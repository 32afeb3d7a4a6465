-- Towers, readings, mean signal and main cause per square of a quarter degree.
WITH placed AS (
    SELECT *, floor(latitude * 4) / 4 AS grid_lat, floor(longitude * 4) / 4 AS grid_lon,
           count(reading_id) OVER (PARTITION BY grid_lat, grid_lon, degradation_cause) AS alike
    FROM wh_towers LEFT JOIN wh_readings USING (tower_id)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT grid_lat, grid_lon, count(DISTINCT tower_id) AS towers, count(reading_id) AS readings,
       avg(rsrp_proxy) AS avg_rsrp,
       first(degradation_cause ORDER BY alike DESC, degradation_cause) AS main_cause
FROM placed
GROUP BY ALL
