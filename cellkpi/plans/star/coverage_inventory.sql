-- Listings, cells and median reach per operator, circle and radio type.
SELECT operator_name, circle, radio, count(*) AS tower_rows,
       count(DISTINCT [mcc, mnc, lac, cid]) AS distinct_cells,
       median(range_m::DOUBLE) AS median_range_m
FROM ${named_listings}
GROUP BY ALL
