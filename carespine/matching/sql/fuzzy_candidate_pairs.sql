SELECT ccn, npi, match_score,
       row_number() OVER (PARTITION BY ccn ORDER BY match_score DESC, npi)::INT AS place,
       max(match_score) OVER (PARTITION BY ccn) - match_score AS score_gap,
       count(*) OVER (PARTITION BY ccn) AS candidate_count
FROM {zip_candidates}
WHERE match_score >= 88
