-- How an enrollment id resolves.
SELECT CASE WHEN $1 IS NULL THEN 'blank'
            WHEN count(*) = 0 THEN 'unknown'
            WHEN count(DISTINCT nullif(npi, '')) = 0 THEN 'no_npi'
            WHEN count(DISTINCT nullif(npi, '')) = 1 THEN 'resolved'
            ELSE 'ambiguous' END
FROM enrollments
WHERE enrlmt_id = $1
