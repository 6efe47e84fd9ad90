UNPIVOT (
    SELECT COLUMNS(*)::TEXT
    FROM (
        SELECT count(*) AS npi_total,
               count(*) FILTER (entity_type = '1') AS npi_type1,
               count(*) FILTER (entity_type = '2') AS npi_type2,
               count(*) FILTER (tin_status = 'present_unexpected') AS npi_with_tin,
               count(*) FILTER (tin_status = 'suppressed_unavail') AS npi_tin_suppressed,
               (SELECT count(*) FROM {bridge_npi_taxonomy}) AS taxonomy_edges,
               (SELECT count(*) FROM {rel_reassignment}) AS reassignment_edges,
               (SELECT count(*) FROM {dim_ccn}) AS ccn_total,
               (SELECT count(*) FROM {bridge_ccn_npi}) AS ccn_npi_bridged,
               (SELECT count(*) FROM {dim_ccn} ANTI JOIN {bridge_ccn_npi} USING (ccn))
                   AS ccn_unbridged,
               'NOT PUBLIC (confidential / <UNAVAIL>)' AS GAP_tin_per_npi,
               'NOT PUBLIC (claims are PHI)' AS GAP_claim_level_rendering_attending
        FROM {dim_npi}
    )
) ON COLUMNS(*) INTO NAME metric VALUE value
