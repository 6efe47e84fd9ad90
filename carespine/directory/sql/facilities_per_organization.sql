SELECT npi, linked_ccns, linked_ccn_names, ccn_match_scores
FROM {master}
WHERE ccn_match_scores <> ''
