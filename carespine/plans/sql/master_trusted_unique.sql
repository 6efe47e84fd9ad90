WITH providers AS (SELECT * EXCLUDE (update_id, updated_at) FROM {identity_rows(npi_registry, 1)}),
     reassignments AS (SELECT '' AS reasgn_bnft_enrlmt_id, '' AS rcv_bnft_enrlmt_id WHERE false)
FROM {master_of}
