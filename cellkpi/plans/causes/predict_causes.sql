-- Every reading's cause with the highest margin, found by walking each tree.
WITH RECURSIVE nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM cause_model
), walk AS (
    SELECT reading_id, features, tree_id, cause, 0 AS node
    FROM ${encode_training_rows}, cause_model
    UNION ALL
    SELECT reading_id, features, tree_id, cause,
           if(coalesce(features[place] < threshold, null_goes_left), left_node, right_node)
    FROM walk JOIN nodes USING (tree_id, node) JOIN ${model_features} USING (feature)
), margins AS (
    SELECT reading_id, cause, sum(leaf_value) AS total
    FROM walk JOIN nodes USING (tree_id, node)
    GROUP BY ALL
)
SELECT reading_id, first(cause ORDER BY total DESC, cause) AS predicted_cause,
       max(total) AS margin, exp(max(total)) / sum(exp(total)) AS probability
FROM margins
GROUP BY reading_id
