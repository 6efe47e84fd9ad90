WITH candidates AS MATERIALIZED {fuzzy_candidate_pairs}, verdicts AS (
    FROM link_reviews
    WHERE npi IN (SELECT npi FROM {dim_npi} WHERE entity_type = '2')
    QUALIFY row_number() OVER (PARTITION BY ccn, npi ORDER BY reviewed_at DESC, review_id DESC) = 1
), confirmed AS (
    SELECT ccn, npi AS confirmed_npi, review_id FROM verdicts WHERE is_match
    QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY reviewed_at DESC, review_id DESC) = 1
), matched AS (
    SELECT ccn, arg_min(npi, place) AS auto_npi,
        arg_min(npi, place) FILTER (is_match IS NOT false) AS matched_npi
    FROM candidates LEFT JOIN verdicts USING (ccn, npi)
    GROUP BY ccn
), chosen AS (
    SELECT ccn, coalesce(confirmed_npi, matched_npi) AS npi, review_id, auto_npi
    FROM {dim_ccn} LEFT JOIN confirmed USING (ccn) LEFT JOIN matched USING (ccn)
)
SELECT ccn, npi,
    CASE
        WHEN review_id IS NOT NULL THEN 'reviewed'
        WHEN npi IS NOT NULL THEN 'matched'
        WHEN auto_npi IS NOT NULL THEN 'rejected'
        ELSE 'unlinked'
    END AS basis,
    match_score, review_id, auto_npi
FROM chosen LEFT JOIN candidates USING (ccn, npi)
