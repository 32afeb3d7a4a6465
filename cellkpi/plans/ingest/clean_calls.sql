-- The calls with a readable time, numbered and under warehouse names.
SELECT row_number() OVER (ORDER BY src_ord) AS reading_id, src_ord, ts, user_id, source_tower_id,
       if(isnan(signal_dbm), NULL, signal_dbm) AS rsrp_proxy,
       if(isnan(snr), NULL, snr) AS sinr_proxy,
       if(isnan(call_duration), NULL, call_duration) AS call_duration,
       if(isnan(distance_to_tower), NULL, distance_to_tower) AS distance_to_tower,
       if(isnan(attenuation), NULL, attenuation) AS attenuation,
       environment_type, call_type, call_direction
FROM (SELECT *, ${time_of_text} AS ts FROM calls)
WHERE ts IS NOT NULL
