-- Every network code with its rows on both sides and what is wrong with it.
SELECT mcc, mnc,
       count(*) FILTER (owner IS NULL) AS tower_rows,
       count(owner) AS lookup_rows,
       CASE WHEN lookup_rows = 0 THEN 'unlisted'
            WHEN count(DISTINCT owner) > 1 THEN 'conflicting'
            WHEN lookup_rows > 1 THEN 'repeated'
            WHEN tower_rows = 0 THEN 'unused'
            ELSE 'ok'
       END AS finding
FROM (
    SELECT mcc, mnc, [operator_name, circle] AS owner FROM operator_codes
    UNION ALL
    SELECT mcc, mnc, NULL FROM ${union_tower_files}
)
GROUP BY mcc, mnc
