WITH expected AS {registry_headers}, accepted AS {registry_rows}, files AS (
    SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS fields,
           count(*) FILTER (line_no <> 1) AS data_lines
    FROM {split_lines}
    GROUP BY file_name
)
SELECT file_name, len(fields)::INT AS field_count,
       (SELECT concat(listagg(column_name, '; ' ORDER BY column_name))
        FROM expected WHERE NOT list_contains(fields, header)) AS missing_columns,
       (SELECT concat(listagg(DISTINCT field, '; ' ORDER BY field))
        FROM unnest(fields) AS found(field)
        WHERE field <> '' AND field NOT IN (SELECT header FROM expected)) AS unknown_headers,
       (SELECT count(*)::INT FROM expected
        WHERE column_name LIKE 'taxonomy_code%' AND list_contains(fields, header)) AS slot_count,
       coalesce(taken, 0) AS accepted_lines, data_lines - coalesce(taken, 0) AS rejected_lines
FROM files
LEFT JOIN (SELECT file_name, count(*) AS taken FROM accepted GROUP BY ALL) USING (file_name)
