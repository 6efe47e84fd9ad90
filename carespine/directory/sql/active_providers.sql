SELECT npi, entity_type, org_name, individual_name, city, state, zip5, primary_taxonomy,
       all_taxonomies, taxonomy_count
FROM {master}
WHERE entity_type IN ('1', '2')
