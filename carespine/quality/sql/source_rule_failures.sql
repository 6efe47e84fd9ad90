WITH labels AS (
    SELECT 'npi_registry' AS source_table, 'npi_format' AS rule,
           NOT coalesce(npi SIMILAR TO '[0-9]{10}', false) AS failed
    FROM npi_registry
    UNION ALL SELECT 'npi_registry', 'key_repeated', count(*) OVER (PARTITION BY npi) > 1
    FROM npi_registry
    UNION ALL SELECT 'npi_registry', 'zip_format',
                     zip <> '' AND {zip5(zip)} NOT SIMILAR TO '[0-9]{5}'
    FROM npi_registry
    UNION ALL SELECT 'npi_registry', 'entity_type', entity_type NOT IN ('', '1', '2')
    FROM npi_registry
    UNION ALL SELECT 'npi_registry', 'tin_present', {tin_status(ein)} = 'present_unexpected'
    FROM npi_registry
    UNION ALL SELECT 'enrollments', 'npi_format', NOT coalesce(npi SIMILAR TO '[0-9]{10}', false)
    FROM enrollments
    UNION ALL SELECT 'enrollments', 'id_format', NOT coalesce(enrlmt_id[1] IN ('I', 'O'), false)
    FROM enrollments
    UNION ALL SELECT 'reassignments', 'id_format',
                     (reasgn_bnft_enrlmt_id LIKE 'I%' AND rcv_bnft_enrlmt_id LIKE 'O%') IS NOT TRUE
    FROM reassignments
    UNION ALL SELECT 'facilities', 'key_repeated', count(*) OVER (PARTITION BY prvdr_num) > 1
    FROM facilities
    UNION ALL SELECT 'facilities', 'zip_format',
                     zip_cd <> '' AND {zip5(zip_cd)} NOT SIMILAR TO '[0-9]{5}'
    FROM facilities
    UNION ALL SELECT 'facilities', 'ccn_format', length(prvdr_num) <> 6
    FROM facilities
), rules AS (
    SELECT source_table, unnest(names) AS rule
    FROM (VALUES
        ('npi_registry', ['npi_format', 'key_repeated', 'zip_format']),
        ('npi_registry', ['entity_type', 'tin_present']),
        ('enrollments', ['npi_format', 'id_format']),
        ('reassignments', ['id_format']),
        ('facilities', ['key_repeated', 'zip_format', 'ccn_format'])
    ) AS sources(source_table, names)
)
SELECT source_table, rule, count(labels.rule) AS checked_rows,
       count(*) FILTER (failed) AS failed_rows
FROM rules LEFT JOIN labels USING (source_table, rule)
GROUP BY source_table, rule
