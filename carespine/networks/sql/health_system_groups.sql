WITH organizations AS {keyed_organizations},
parents AS (FROM {subpart_parent_links} WHERE parent_npi IS NOT NULL),
enrolled AS (
    SELECT DISTINCT npi, pecos_asct_cntl_id
    FROM enrollments SEMI JOIN organizations USING (npi)
    WHERE pecos_asct_cntl_id <> ''
), related AS (
    SELECT npi, npi AS other FROM organizations
    UNION SELECT npi, parent_npi FROM parents
    UNION SELECT parent_npi, npi FROM parents
    UNION SELECT a.npi, b.npi FROM enrolled AS a JOIN enrolled AS b USING (pecos_asct_cntl_id)
)
SELECT npi, lowest AS system_npi, count(*) OVER (PARTITION BY lowest) AS org_count,
       sum(count(ccn)) OVER (PARTITION BY lowest)::BIGINT AS facility_count
FROM {lowest_connected} LEFT JOIN {bridge_ccn_npi} USING (npi)
GROUP BY npi, lowest
