WITH RECURSIVE neighbours AS {billing_neighbours},
labels(npi, lowest) USING KEY (npi) AS (
    SELECT DISTINCT npi, npi FROM neighbours
    UNION ALL
    SELECT other, min(changed.lowest)
    FROM labels AS changed
    JOIN neighbours USING (npi)
    JOIN recurring.labels AS known ON known.npi = other AND changed.lowest < known.lowest
    GROUP BY other
)
SELECT npi, count(*) AS degree, lowest AS network_npi,
       count(*) OVER (PARTITION BY lowest) AS node_count,
       (sum(count(*)) OVER (PARTITION BY lowest) // 2)::BIGINT AS edge_count
FROM labels JOIN neighbours USING (npi)
GROUP BY npi, lowest
