WITH RECURSIVE links AS (
    SELECT npi, parent_npi FROM {subpart_parent_links} WHERE parent_npi IS NOT NULL
), ancestors AS (
    SELECT npi AS start, parent_npi AS ancestor FROM links
    UNION
    SELECT start, parent_npi FROM ancestors JOIN links ON npi = ancestor
), kept AS (
    FROM links
    WHERE npi NOT IN (SELECT start FROM ancestors GROUP BY 1 HAVING min(ancestor) = start)
), families AS (
    SELECT DISTINCT parent_npi AS npi, parent_npi AS root_npi, 0 AS depth
    FROM kept
    WHERE parent_npi NOT IN (SELECT npi FROM kept)
    UNION ALL
    SELECT kept.npi, root_npi, depth + 1 FROM families JOIN kept ON parent_npi = families.npi
)
SELECT *, count(*) OVER (PARTITION BY root_npi) AS family_size FROM families
