-- Every tower listing with its number, cleaned place, operator and circle.
SELECT t.*, row_number() OVER (ORDER BY t.source_name, t.src_ord) AS tower_id,
       if(isnan(lon), NULL, lon) AS longitude, if(isnan(lat), NULL, lat) AS latitude,
       coalesce(c.operator_name, 'Unknown') AS operator_name,
       coalesce(c.circle, 'Unknown') AS circle
FROM ${union_tower_files} t
LEFT JOIN (SELECT DISTINCT ON (mcc, mnc) * FROM operator_codes ORDER BY src_ord) c
    ON t.mcc IS NOT DISTINCT FROM c.mcc AND t.mnc IS NOT DISTINCT FROM c.mnc
