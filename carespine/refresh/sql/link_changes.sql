WITH old AS {bridge_ccn_npi}, new AS (WITH providers AS {updated_identities} FROM {links_among})
SELECT ccn,
       CASE WHEN old.npi IS NULL THEN 'added' WHEN new.npi IS NULL THEN 'removed'
            WHEN old.npi <> new.npi THEN 'relinked'
            WHEN old.match_score <> new.match_score THEN 'rescored' END AS change_type,
       old.npi AS old_npi, old.match_score AS old_score,
       new.npi AS new_npi, new.match_score AS new_score
FROM old FULL JOIN new USING (ccn)
WHERE change_type IS NOT NULL
