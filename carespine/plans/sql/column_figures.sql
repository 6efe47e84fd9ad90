-- Rows, filled values and characters of each column of the named table, even if it is empty.
SELECT '$1' AS table_name, column_name, unnest(figures)
FROM (
    UNPIVOT (
        SELECT struct_pack(
            row_count := count(*),
            filled_count := count(nullif(COLUMNS(*)::TEXT, '')),
            total_chars := CASE WHEN typeof(min(COLUMNS(*))) = 'VARCHAR'
                                THEN coalesce(sum(length(COLUMNS(*)::TEXT)), 0)::BIGINT END)
        FROM $1
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
