-- The master of the caller's table "providers": everything said of an NPI is stacked, then folded.
WITH resolved AS (
    FROM {rel_reassignment} WHERE ind_npi IS NOT NULL AND bill_npi IS NOT NULL
), facts AS (
    SELECT npi, slot, taxonomy_code, taxonomy_code || if(is_primary, '*', '') AS label
    FROM {bridge_npi_taxonomy}
    UNION ALL BY NAME SELECT DISTINCT ind_npi AS npi, bill_npi FROM resolved
    UNION ALL BY NAME SELECT DISTINCT ind_npi AS npi, bill_org_name FROM resolved
    UNION ALL BY NAME SELECT DISTINCT bill_npi AS npi, ind_npi FROM resolved
    UNION ALL BY NAME SELECT npi, ccn, facility_name, match_score::TEXT AS score FROM {links_among}
    UNION ALL BY NAME SELECT npi FROM providers
), folded AS (
    SELECT npi,
           concat(listagg(label, '; ' ORDER BY slot, label)) AS all_taxonomies,
           count(DISTINCT taxonomy_code) AS taxonomy_count,
           concat(listagg(bill_npi, '; ' ORDER BY bill_npi)) AS reassigns_to_billing_npis,
           concat(listagg(bill_org_name, '; ' ORDER BY bill_org_name)) AS reassigns_to_billing_orgs,
           count(bill_npi) AS reassignment_out_count,
           concat(listagg(ind_npi, '; ' ORDER BY ind_npi)) AS receives_reassignment_from_npis,
           count(ind_npi) AS reassignment_in_count,
           concat(listagg(ccn, '; ' ORDER BY ccn)) AS linked_ccns,
           concat(listagg(facility_name, '; ' ORDER BY ccn)) AS linked_ccn_names,
           concat(listagg(score, '; ' ORDER BY ccn)) AS ccn_match_scores
    FROM facts
    GROUP BY npi
)
FROM providers JOIN folded USING (npi)
