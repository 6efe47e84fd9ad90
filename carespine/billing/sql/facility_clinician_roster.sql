SELECT ccn, ind_npi, bill_npi, match_score, individual_name, primary_taxonomy,
       (entity_type = '1') IS TRUE AS is_active
FROM {bridge_ccn_npi} AS link
JOIN {billing_links} ON bill_npi = link.npi
LEFT JOIN {dim_npi} AS person ON person.npi = ind_npi
