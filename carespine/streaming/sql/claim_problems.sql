WITH roles AS (
    SELECT DISTINCT claim_id, unnest(['billing', 'rendering', 'attending']) AS provider_role,
           nullif(unnest([billing_npi, rendering_npi, attending_npi]), '') AS npi
    FROM payer_claims
)
SELECT claim_id, provider_role, npi,
       CASE WHEN npi IS NULL THEN if(provider_role = 'attending', NULL, 'missing')
            WHEN npi NOT SIMILAR TO '[0-9]{10}' THEN 'malformed'
            WHEN type_label IS NULL THEN 'unknown'
            WHEN type_label = 'Unknown' THEN 'inactive'
            WHEN entity_type = '2' AND provider_role <> 'billing' THEN 'not_individual'
       END AS problem
FROM roles LEFT JOIN {dim_npi} USING (npi)
WHERE problem IS NOT NULL
