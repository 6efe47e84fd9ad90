SELECT state, extract_no, count(*) AS row_count, min(npi) AS first_npi, max(npi) AS last_npi
FROM (
    SELECT *, ceil(row_number() OVER (PARTITION BY state ORDER BY npi) / 1048575)::INT AS extract_no
    FROM {dim_npi}
)
GROUP BY state, extract_no
