WITH links AS (SELECT *, count(*) OVER (PARTITION BY bill_npi) AS size FROM {billing_links})
SELECT a.bill_npi AS npi_a, b.bill_npi AS npi_b, count(*) AS shared_count,
       a.size AS size_a, b.size AS size_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM links AS a JOIN links AS b ON a.ind_npi = b.ind_npi AND a.bill_npi < b.bill_npi
GROUP BY a.bill_npi, b.bill_npi, a.size, b.size
HAVING count(*) >= 2
