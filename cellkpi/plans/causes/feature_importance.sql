-- Each measure's splits and mean gain in the saved classifier.
SELECT feature, count(gain) AS split_count, coalesce(avg(gain), 0) AS mean_gain,
       coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance
FROM ${model_features}
LEFT JOIN (SELECT unnest(nodes, recursive := true) FROM cause_model) USING (feature)
GROUP BY feature
ORDER BY importance DESC, feature
