SELECT state, count(*) AS size
FROM {billing_links} JOIN {keyed_organizations} ON npi = bill_npi
GROUP BY state, bill_npi
