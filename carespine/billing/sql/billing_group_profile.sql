WITH members AS (
    SELECT bill_npi, npi, state, primary_taxonomy AS code,
           count(*) OVER (PARTITION BY ind_npi) AS memberships,
           count(*) OVER (PARTITION BY bill_npi, primary_taxonomy) AS holders
    FROM {billing_links} LEFT JOIN {dim_npi} ON npi = ind_npi AND entity_type = '1'
)
SELECT bill_npi, count(*) AS member_count, count(*) FILTER (memberships = 1) AS exclusive_count,
       count(npi) AS active_count, count(DISTINCT state) AS state_count,
       count(DISTINCT code) AS specialty_count,
       first(code ORDER BY holders DESC, code) FILTER (code IS NOT NULL) AS top_taxonomy,
       max(holders) FILTER (code IS NOT NULL) / count(npi) AS top_share
FROM members
GROUP BY bill_npi
