SELECT ccn, name AS facility_name, npi, match_score, 'name+zip5_fuzzy' AS match_method
FROM {candidates_among}
WHERE match_score >= 88
QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY match_score DESC, npi) = 1
