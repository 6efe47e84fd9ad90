SELECT ccn, name AS facility_name, min(npi) AS npi, 100::DOUBLE AS match_score,
       'name+zip5_exact' AS match_method
FROM (SELECT ccn, name, zip5, {match_name(name)} AS cleaned FROM {dim_ccn})
JOIN (SELECT npi, zip5, {match_name(org_name)} AS cleaned FROM {keyed_organizations})
    USING (zip5, cleaned)
WHERE cleaned <> ''
GROUP BY ccn, name
