WITH damaged AS MATERIALIZED (
    SELECT enrlmt_id, entity_type, state, {name_key(own_name)} AS left_key
    FROM (
        SELECT enrlmt_id, if(enrlmt_id LIKE 'I%', '1', '2') AS entity_type, state_cd AS state,
            if(enrlmt_id LIKE 'I%', concat(first_name, ' ', last_name), org_name) AS own_name
        FROM enrollments
        WHERE left(enrlmt_id, 1) IN ('I', 'O')
            AND NOT regexp_full_match(coalesce(npi, ''), '[0-9]{10}')
    )
), listed AS MATERIALIZED (
    SELECT npi, entity_type, state, {name_key(own_name)} AS right_key
    FROM (SELECT *, if(entity_type = '1', individual_name, org_name) AS own_name FROM {dim_npi})
    WHERE state <> ''
), pairs AS MATERIALIZED (
    FROM damaged JOIN listed USING (entity_type, state)
    WHERE 100 * levenshtein(left_key, right_key) <= 12 * (length(left_key) + length(right_key))
), best AS (
    SELECT enrlmt_id, match_score, count(DISTINCT npi) AS best_count, min(npi) AS npi
    FROM (
        FROM {scored_pairs} WHERE 100 * (n - d) >= 88 * n
        QUALIFY match_score = max(match_score) OVER (PARTITION BY enrlmt_id)
    )
    GROUP BY ALL
), links AS (
    SELECT DISTINCT
        nullif(reasgn_bnft_enrlmt_id, '') AS one, nullif(rcv_bnft_enrlmt_id, '') AS other
    FROM reassignments
), stakes AS (
    SELECT enrlmt_id, count(*) AS reassignment_count
    FROM (SELECT unnest(list_distinct([one, other])) AS enrlmt_id FROM links)
    GROUP BY ALL
)
SELECT enrlmt_id, if(best_count = 1, npi, NULL) AS suggested_npi, match_score,
    coalesce(best_count, 0) AS best_count, coalesce(reassignment_count, 0) AS reassignment_count
FROM (SELECT DISTINCT enrlmt_id FROM damaged)
LEFT JOIN best USING (enrlmt_id)
LEFT JOIN stakes USING (enrlmt_id)
