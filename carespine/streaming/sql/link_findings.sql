WITH links AS {bridge_ccn_npi},
     providers AS (SELECT DISTINCT * FROM {identity_rows(registry_updates, 1)})
SELECT update_id, ccn, found.npi, found.match_score,
       CASE WHEN links.npi IS NULL THEN 'new_link' WHEN links.npi = found.npi THEN 'same_npi'
            WHEN found.match_score > links.match_score THEN 'better' ELSE 'rival' END AS finding
FROM {candidates_among} AS found LEFT JOIN links USING (ccn)
WHERE found.match_score >= 88
