WITH confusion AS (
    SELECT threshold,
           count(*) FILTER (label AND accepted) AS true_pos,
           count(*) FILTER (NOT label AND accepted) AS false_pos,
           count(*) FILTER (label AND NOT accepted) AS false_neg,
           count(*) FILTER (NOT label AND NOT accepted) AS true_neg
    FROM (
        SELECT range::INT AS threshold, label, (100 * (n - d) >= range * n) IS TRUE AS accepted
        FROM range(50, 101) LEFT JOIN {labelled_pairs} ON true
    )
    GROUP BY threshold
)
SELECT *, true_pos / nullif(true_pos + false_pos, 0) AS precision,
       true_pos / nullif(true_pos + false_neg, 0) AS recall,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1,
       row_number() OVER (ORDER BY coalesce(f1, 0) DESC, threshold DESC) = 1 AS is_best
FROM confusion
