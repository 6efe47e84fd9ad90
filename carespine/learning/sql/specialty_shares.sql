SELECT bill_npi, primary_taxonomy AS code,
       sum(count(*)) OVER (PARTITION BY bill_npi)::BIGINT AS member_count,
       count(*) / member_count AS share
FROM {billing_links} JOIN {dim_npi} ON npi = ind_npi
WHERE primary_taxonomy IS NOT NULL
GROUP BY bill_npi, primary_taxonomy
QUALIFY member_count >= 5
