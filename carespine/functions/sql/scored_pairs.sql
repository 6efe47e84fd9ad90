-- Scores the caller's table "pairs", which has the columns left_key and right_key.
SELECT *, 100 * (1 - d::DOUBLE / n::DOUBLE) AS match_score
FROM (
    SELECT *, {indel_distance(left_key, right_key)} AS d, length(left_key) + length(right_key) AS n
    FROM pairs
    WHERE left_key <> '' AND right_key <> ''
)
