WITH chosen AS (
    SELECT npi, tin, count(DISTINCT claim_id) AS claims, count(*) OVER (PARTITION BY npi) AS tins
    FROM (
        SELECT *, billing_npi AS npi, regexp_replace(billing_tin, '[ -]', '', 'g') AS tin
        FROM payer_claims
    )
    WHERE tin SIMILAR TO '[0-9]{9}'
    GROUP BY npi, tin
    QUALIFY row_number()
        OVER (PARTITION BY npi ORDER BY claims DESC, max(received_at) DESC, tin) = 1
)
SELECT npi, tin, coalesce(claims, 0) AS tin_claims, coalesce(tins, 0) AS distinct_tins,
       if(tin IS NULL, tin_status, 'filled_internal') AS tin_status
FROM {dim_npi} LEFT JOIN chosen USING (npi)
