WITH pairs AS MATERIALIZED (
    SELECT ccn, npi, is_match AS label, reviewed_at, left_key, {name_key(org_name)} AS right_key
    FROM link_reviews JOIN {keyed_facilities} USING (ccn) JOIN {dim_npi} USING (npi)
    QUALIFY row_number() OVER (PARTITION BY ccn, npi ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT pairs.*, d, n, match_score FROM pairs LEFT JOIN {scored_pairs} USING (ccn, npi)
