WITH RECURSIVE successors AS (
    SELECT npi, min(replacement_npi) AS successor
    FROM npi_registry
    WHERE replacement_npi <> ''
    GROUP BY npi
), walks AS (
    SELECT npi AS start, successor AS here, [npi] AS behind FROM successors
    UNION ALL
    SELECT start, successor, list_append(behind, here)
    FROM walks JOIN successors ON npi = here
    WHERE NOT list_contains(behind, here)
), ends AS (
    FROM walks ANTI JOIN successors ON npi = here
)
SELECT npi, here AS final_npi, len(behind)::INT AS hops,
       CASE WHEN here IS NULL THEN 'cycle'
            WHEN here IN (SELECT npi FROM npi_registry) THEN 'resolved'
            ELSE 'unlisted' END AS status
FROM successors LEFT JOIN ends ON start = npi
