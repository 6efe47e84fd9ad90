SELECT lookup, npi, ccn, state, org_count, entity_type, org_name, individual_name, city, zip5,
    primary_taxonomy, all_taxonomies, taxonomy_count, linked_ccns, ccn_match_scores, facility_name,
    match_score
FROM (
    SELECT 'orgs_by_state' AS lookup, * FROM {orgs_by_state}
    UNION ALL BY NAME
    SELECT 'providers_by_primary_taxonomy' AS lookup, * FROM {providers_by_primary_taxonomy}
    UNION ALL BY NAME
    SELECT 'bridged_providers' AS lookup, * FROM {bridged_providers}
    UNION ALL BY NAME
    SELECT 'state_organizations' AS lookup, * FROM {state_organizations}
    UNION ALL BY NAME
    SELECT 'high_confidence_links' AS lookup, * FROM {high_confidence_links}
    UNION ALL BY NAME
    SELECT 'active_providers' AS lookup, * FROM {active_providers}
)
