SELECT e.npi,
       count(DISTINCT nullif(enrlmt_id, '')) AS enrollment_count,
       count(DISTINCT nullif(pecos_asct_cntl_id, '')) AS entity_count,
       count(DISTINCT nullif(state_cd, '')) AS state_count,
       CASE WHEN p.npi IS NULL THEN 'not_in_registry'
            WHEN coalesce(entity_type, '') NOT IN ('1', '2') THEN 'inactive'
            WHEN bool_or(enrlmt_id[1] = if(entity_type = '1', 'O', 'I')) THEN 'type_conflict'
            WHEN state IS NOT NULL AND state_count > 0 AND count(*) FILTER (state_cd = state) = 0
                THEN 'state_conflict'
            ELSE 'ok' END AS status
FROM enrollments AS e LEFT JOIN {dim_npi} AS p ON p.npi = e.npi
WHERE e.npi <> ''
GROUP BY e.npi, p.npi, entity_type, state
