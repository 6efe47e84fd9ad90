WITH best AS (
    SELECT ccn, count(*) OVER (PARTITION BY ccn) AS candidates, npi, org_name, match_score
    FROM {zip_candidates}
    QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY match_score DESC, npi) = 1
)
SELECT ccn, name AS facility_name, zip5,
       CASE WHEN left_key = '' THEN 'empty_name' WHEN candidates IS NULL THEN 'no_candidate'
            ELSE 'below_threshold' END AS reason,
       coalesce(candidates, 0) AS candidate_count,
       npi AS best_npi, org_name AS best_org_name, match_score AS best_score
FROM {keyed_facilities} LEFT JOIN best USING (ccn)
WHERE coalesce(match_score, 0) < 88
