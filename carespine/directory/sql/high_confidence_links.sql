SELECT ccn, facility_name, npi, org_name, state, match_score
FROM {bridge_ccn_npi} JOIN {dim_npi} USING (npi)
WHERE match_score >= 95
