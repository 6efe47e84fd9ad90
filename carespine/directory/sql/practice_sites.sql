SELECT zip5, address_key,
       count(*) FILTER (entity_type = '1') AS individual_count,
       count(*) FILTER (entity_type = '2') AS org_count,
       count(DISTINCT primary_taxonomy) AS specialty_count,
       CASE WHEN org_count = 1 THEN min(npi) FILTER (entity_type = '2') END AS sole_org_npi
FROM (SELECT *, {address_key(addr1)} AS address_key FROM {dim_npi})
WHERE entity_type IN ('1', '2') AND zip5 <> '' AND address_key <> ''
GROUP BY zip5, address_key
HAVING count(*) >= 2
