-- Shapley values from their definition, summed leaf by leaf over all 128 sets of known measures.
-- A reading matters to a leaf only through the set of measures whose tests on its path it fails.
WITH RECURSIVE nodes AS (
    SELECT tree_id, cause, generate_subscripts(nodes, 1) - 1 AS node,
           unnest(nodes, recursive := true)
    FROM cause_model
), steps AS (
    SELECT tree_id, cause, node AS leaf, leaf_value, node, cover, NULL::VARCHAR AS feature,
           NULL::DOUBLE AS threshold, true AS null_goes_left, true AS went_left, 1::DOUBLE AS share
    FROM nodes
    WHERE leaf_value IS NOT NULL
    UNION ALL
    SELECT s.tree_id, s.cause, s.leaf, s.leaf_value, n.node, n.cover, n.feature,
           n.threshold, n.null_goes_left, s.node = n.left_node, s.cover / n.cover
    FROM steps s JOIN nodes n ON s.tree_id = n.tree_id AND s.node IN (n.left_node, n.right_node)
), paths AS (
    SELECT * FROM steps LEFT JOIN ${model_features} USING (feature)
), failures AS MATERIALIZED (
    SELECT reading_id, cause, tree_id, leaf,
           bit_or(if(coalesce(features[place] < threshold, null_goes_left) = went_left,
                     0, feature_bit)) AS failed
    FROM ${encode_training_rows}, paths
    GROUP BY ALL
), worths AS (
    SELECT tree_id, leaf, known, bit_count(known)::INT AS size,
           any_value(leaf_value) * product(if(known & feature_bit > 0, 1, share)) AS worth
    FROM paths, range(128) AS sets (known)
    GROUP BY ALL
), leaf_shares AS (
    SELECT tree_id, leaf, failed, place,
           sum(if(known = 0, worth, 0)) AS base, sum(if(known = 127, worth, 0)) AS whole,
           sum(worth * if(known & feature_bit > 0, 1, -1)
               * factorial(size - sign(known & feature_bit))
               * factorial(6 - size + sign(known & feature_bit)) / factorial(7)) AS part
    FROM (SELECT DISTINCT tree_id, leaf, failed FROM failures) JOIN worths USING (tree_id, leaf),
         ${model_features}
    WHERE known & failed = 0
    GROUP BY ALL
), leaves AS (
    SELECT tree_id, leaf, failed, any_value(base) AS base, any_value(whole) AS whole,
           list(part ORDER BY place) AS parts
    FROM leaf_shares
    GROUP BY ALL
)
SELECT reading_id, cause, sum(base) AS base_value, sum(whole) AS margin,
       sum(parts[1]) AS shap_rsrp_proxy, sum(parts[2]) AS shap_sinr_proxy,
       sum(parts[3]) AS shap_prb_utilization, sum(parts[4]) AS shap_handover_rate,
       sum(parts[5]) AS shap_distance_to_tower, sum(parts[6]) AS shap_call_duration,
       sum(parts[7]) AS shap_attenuation
FROM failures JOIN leaves USING (tree_id, leaf, failed)
GROUP BY ALL
