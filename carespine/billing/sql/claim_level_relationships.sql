WITH claims AS (SELECT DISTINCT * FROM payer_claims)
SELECT relation, from_npi, to_npi, count(*) AS claim_count,
       coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_total,
       min(service_date) AS first_service, max(service_date) AS last_service
FROM (
    SELECT 'rendering_billing' AS relation, rendering_npi AS from_npi, billing_npi AS to_npi, *
    FROM claims
    UNION ALL SELECT 'attending_billing', attending_npi, billing_npi, * FROM claims
    UNION ALL SELECT 'rendering_attending', rendering_npi, attending_npi, * FROM claims
)
WHERE from_npi <> '' AND to_npi <> ''
GROUP BY relation, from_npi, to_npi
