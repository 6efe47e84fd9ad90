SELECT zip5, count(npi) AS provider_count, count(*) FILTER (entity_type = '2') AS org_count,
       count(ccn) AS facility_count,
       count(*) FILTER (entity_type = '2' AND {name_key(org_name)} <> '')
           * count(*) FILTER (left_key <> '') AS pair_count,
       coalesce(pair_count / nullif(sum(pair_count) OVER (), 0), 0) AS pair_share
FROM (FROM {dim_npi} UNION ALL BY NAME FROM {keyed_facilities})
GROUP BY zip5
