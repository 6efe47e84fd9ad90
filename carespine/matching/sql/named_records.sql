SELECT 'organization' AS side, npi AS record_id, org_name AS raw_name, zip5
FROM {keyed_organizations}
UNION ALL
SELECT 'facility', ccn, name, zip5 FROM {dim_ccn}
