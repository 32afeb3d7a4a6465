-- RF readings per kind of interference.
SELECT coalesce(interference_type, 'None') AS interference_type,
       count(*) AS readings,
       count(*) / (SELECT count(*) FROM rf_signals) AS type_share
FROM rf_signals
GROUP BY 1
