SELECT ['state_code', 'state', 'code', 'total'][grouping(place, taxonomy_code) + 1] AS grain,
       place AS state, taxonomy_code, count(DISTINCT npi) AS npi_count
FROM (SELECT *, nullif(state, '') AS place FROM {registry_slots(npi_registry)})
WHERE taxonomy_code IS NOT NULL
GROUP BY CUBE (place, taxonomy_code)
HAVING count(*) > 0
