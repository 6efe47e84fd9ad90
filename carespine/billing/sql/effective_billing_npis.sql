WITH providers AS {dim_npi}, targets AS (
    SELECT ind_npi AS npi, list(DISTINCT bill_npi) FILTER (bill_npi IS NOT NULL) AS billers
    FROM {rel_reassignment}
    GROUP BY ind_npi
), choices AS (
    SELECT npi, is_sole_prop,
           CASE WHEN targets.npi IS NULL THEN 'self' WHEN billers IS NULL THEN 'unresolved'
                ELSE 'reassigned' END AS basis,
           unnest(CASE basis WHEN 'self' THEN [npi] ELSE coalesce(billers, [NULL]) END) AS bill_npi
    FROM providers LEFT JOIN targets USING (npi)
    WHERE entity_type = '1'
)
SELECT choices.npi, bill_npi, basis, choices.is_sole_prop,
       CASE entity_type WHEN '2' THEN org_name WHEN '1' THEN individual_name END AS bill_name
FROM choices LEFT JOIN providers ON providers.npi = bill_npi
