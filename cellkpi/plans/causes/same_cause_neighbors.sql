-- The three nearest readings of the same cause, by brute force. For small data only.
WITH complete AS (
    SELECT *, count(*) OVER (PARTITION BY degradation_cause) AS members
    FROM ${encode_training_rows}
    WHERE list_count(features) = 7
), pairs AS (
    SELECT a.reading_id, degradation_cause, b.reading_id AS neighbor_id,
           list_distance(a.features, b.features) AS distance
    FROM complete a JOIN complete b USING (degradation_cause)
    WHERE a.reading_id <> b.reading_id AND a.members < (SELECT max(members) FROM complete)
)
SELECT reading_id,
       row_number() OVER (PARTITION BY reading_id ORDER BY distance, neighbor_id) AS neighbor_no,
       degradation_cause, neighbor_id, distance
FROM pairs
QUALIFY neighbor_no <= 3
