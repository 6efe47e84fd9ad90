WITH pairs AS (
    SELECT ind_npi, bill_npi, bool_or(claim_id IS NULL) AS allowed, count(claim_id) AS claims,
           sum(paid_amount) AS paid
    FROM (
        SELECT DISTINCT rendering_npi AS ind_npi, billing_npi AS bill_npi, claim_id, paid_amount
        FROM payer_claims
        UNION ALL BY NAME FROM {billing_links}
    )
    WHERE ind_npi <> '' AND bill_npi <> '' AND ind_npi <> bill_npi
    GROUP BY ind_npi, bill_npi
)
SELECT bill_npi,
       count(*) FILTER (allowed AND claims > 0) AS confirmed_pairs,
       count(*) FILTER (claims = 0) AS unused_pairs,
       count(*) FILTER (NOT allowed) AS unsupported_pairs,
       coalesce(sum(claims) FILTER (NOT allowed), 0)::BIGINT AS unsupported_claims,
       coalesce(sum(paid) FILTER (NOT allowed), 0)::DECIMAL(22, 2) AS unsupported_paid
FROM pairs
GROUP BY bill_npi
