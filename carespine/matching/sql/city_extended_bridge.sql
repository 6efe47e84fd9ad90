-- The Levenshtein distance never exceeds the insert/delete distance, so its test loses no pair.
WITH links AS {bridge_ccn_npi},
unlinked AS MATERIALIZED (FROM {keyed_facilities} ANTI JOIN links USING (ccn)),
organizations AS MATERIALIZED {keyed_organizations},
pairs AS MATERIALIZED (
    SELECT ccn, name, npi, left_key, right_key
    FROM unlinked AS f JOIN organizations AS o
        ON nullif(upper(trim(f.state, ' ')), '') = upper(trim(o.state, ' '))
        AND nullif(upper(trim(f.city, ' ')), '') = upper(trim(o.city, ' '))
    WHERE 100 * levenshtein(left_key, right_key) <= 12 * (length(left_key) + length(right_key))
)
FROM links
UNION ALL
SELECT ccn, name, npi, match_score, 'name+city_fuzzy'
FROM {scored_pairs}
WHERE match_score >= 88
QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY match_score DESC, npi) = 1
