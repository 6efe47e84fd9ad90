WITH lines AS {split_lines}, cells AS (
    SELECT line.file_name, line.line_no, column_name,
           nullif(line.fields[list_position(head.fields, header)], '') AS value
    FROM lines AS line JOIN lines AS head USING (file_name), {registry_headers}
    WHERE head.line_no = 1 AND line.line_no <> 1 AND len(line.fields) = len(head.fields)
)
FROM (
    PIVOT cells ON column_name IN (
        npi, entity_type, replacement_npi, ein, org_name, last_name, first_name, addr1, city, state,
        zip, is_sole_prop, is_subpart, parent_lbn,
        taxonomy_code_1, taxonomy_switch_1, taxonomy_code_2, taxonomy_switch_2,
        taxonomy_code_3, taxonomy_switch_3, taxonomy_code_4, taxonomy_switch_4,
        taxonomy_code_5, taxonomy_switch_5, taxonomy_code_6, taxonomy_switch_6,
        taxonomy_code_7, taxonomy_switch_7, taxonomy_code_8, taxonomy_switch_8,
        taxonomy_code_9, taxonomy_switch_9, taxonomy_code_10, taxonomy_switch_10,
        taxonomy_code_11, taxonomy_switch_11, taxonomy_code_12, taxonomy_switch_12,
        taxonomy_code_13, taxonomy_switch_13, taxonomy_code_14, taxonomy_switch_14,
        taxonomy_code_15, taxonomy_switch_15
    ) USING any_value(value) GROUP BY file_name, line_no
)
WHERE npi IS NOT NULL
