-- The Levenshtein distance never exceeds the insert/delete distance, so its test loses no pair.
WITH named AS MATERIALIZED {keyed_facilities}, organizations AS MATERIALIZED {keyed_organizations},
pairs AS MATERIALIZED (
    SELECT ccn, npi, state, left_key, right_key
    FROM named JOIN organizations USING (state)
    WHERE 100 * levenshtein(left_key, right_key) <= 5 * (length(left_key) + length(right_key))
)
SELECT ccn, npi, state, match_score FROM {scored_pairs} WHERE match_score >= 95
