-- Both tower files, stacked by column name.
SELECT source_name, src_ord, radio, mcc, mnc, lac, cid, lon, lat, range_m,
       samples, avg_signal, updated_at
FROM (
    SELECT 'towers_404' AS source_name, * FROM towers_404
    UNION ALL BY NAME
    SELECT 'towers_405' AS source_name, * FROM towers_405
)
