WITH organizations AS MATERIALIZED (
    SELECT *, nullif({name_key(parent_lbn)}, '') AS parent_key FROM {keyed_organizations}
), candidates AS (
    SELECT child.npi, child.parent_lbn, parent.npi AS candidate,
           CASE WHEN parent.npi IS NULL THEN 4 WHEN nullif(parent.zip5, '') = child.zip5 THEN 1
                WHEN parent.state = child.state THEN 2 ELSE 3 END AS tier
    FROM organizations AS child LEFT JOIN organizations AS parent
        ON parent.right_key = child.parent_key AND parent.npi <> child.npi
    WHERE child.is_subpart = 'Y'
)
SELECT npi, parent_lbn, first(candidate ORDER BY tier, candidate) AS parent_npi,
       ['zip5', 'state', 'national', 'none'][min(tier)] AS match_scope,
       count(candidate) AS candidate_count
FROM candidates
GROUP BY npi, parent_lbn
