-- The seven measures, each with its place from 1 and its bit in a set of measures.
SELECT feature, place, 1 << (place::INT - 1) AS feature_bit
FROM unnest([
    'rsrp_proxy', 'sinr_proxy', 'prb_utilization', 'handover_rate',
    'distance_to_tower', 'call_duration', 'attenuation'
]) WITH ORDINALITY AS listed (feature, place)
