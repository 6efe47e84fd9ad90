-- For each npi of the caller's symmetric, reflexive table "related", the lowest npi it can reach.
WITH RECURSIVE reached AS (
    SELECT npi, npi AS origin FROM related GROUP BY npi HAVING min(other) = npi
    UNION
    SELECT other, origin FROM reached JOIN related USING (npi)
)
SELECT npi, min(origin) AS lowest FROM reached GROUP BY npi
