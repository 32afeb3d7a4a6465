-- The tower dimension.
SELECT radio, mcc, mnc, lac, cid, longitude, latitude, range_m, tower_id, operator_name, circle
FROM ${named_listings}
