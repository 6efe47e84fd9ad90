WITH claims AS (SELECT DISTINCT * FROM payer_claims), mentions AS (
    SELECT *, 'billing' AS provider_role, billing_npi AS npi FROM claims
    UNION ALL SELECT *, 'rendering', rendering_npi FROM claims
    UNION ALL SELECT *, 'attending', attending_npi FROM claims
), active AS (
    SELECT npi AS final_npi, true AS is_active FROM {dim_npi} WHERE entity_type IN ('1', '2')
)
SELECT claim_id, provider_role, npi AS retired_npi, final_npi, hops, status,
    coalesce(is_active, false) AS final_is_active, service_date, paid_amount
FROM mentions JOIN {replacement_npi_chains} USING (npi) LEFT JOIN active USING (final_npi)
WHERE npi <> ''
