WITH pairs AS MATERIALIZED (
    SELECT ccn, name, npi, org_name, left_key, right_key
    FROM (SELECT *, {address_key(addr)} AS address FROM {keyed_facilities})
    ANTI JOIN {bridge_ccn_npi} USING (ccn)
    JOIN (SELECT *, {address_key(addr1)} AS address FROM {keyed_organizations})
        USING (zip5, address)
    WHERE zip5 <> '' AND address <> ''
    QUALIFY count(*) OVER (PARTITION BY ccn) = 1
)
SELECT ccn, pairs.name AS facility_name, pairs.npi, pairs.org_name, match_score AS name_score
FROM pairs LEFT JOIN {scored_pairs} USING (ccn)
