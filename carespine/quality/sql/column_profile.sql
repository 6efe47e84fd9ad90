WITH columns AS (
    UNPIVOT (SELECT count(coalesce(COLUMNS(*), '')) FROM $1)
    ON COLUMNS(*) INTO NAME column_name VALUE row_count
), value_counts AS (
    SELECT column_name, value, count(*) AS holders
    FROM (UNPIVOT $1 ON COLUMNS(*) INTO NAME column_name VALUE value)
    WHERE value <> ''
    GROUP BY ALL
)
SELECT '$1' AS source_table, column_name, row_count,
       (row_count - coalesce(sum(holders), 0))::BIGINT AS blank_count,
       count(value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       coalesce(max(holders), 0) AS top_count
FROM columns LEFT JOIN value_counts USING (column_name)
GROUP BY column_name, row_count
