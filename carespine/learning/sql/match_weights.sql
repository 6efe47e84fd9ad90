WITH RECURSIVE agreements AS MATERIALIZED (
    SELECT ccn, npi, unnest(['name', 'first_word', 'address']) AS field,
           unnest([match_score >= 88,
                   {name_words(name)}[1] = {name_words(org_name)}[1],
                   {address_key(addr)} = {address_key(addr1)} AND {address_key(addr)} <> ''])
               AS agrees
    FROM {zip_candidates}
), estimates AS (
    SELECT 0 AS iteration, unnest(['name', 'first_word', 'address']) AS field,
           0::BIGINT AS agree_count,
           0.9::DOUBLE AS m_prob, 0.1::DOUBLE AS u_prob, 0.01::DOUBLE AS match_share
    UNION ALL
    SELECT iteration + 1, field, count(*) FILTER (agrees),
           (coalesce(sum(weight) FILTER (agrees), 0) + 1) / (coalesce(sum(weight), 0) + 2),
           (coalesce(sum(1 - weight) FILTER (agrees), 0) + 1) / (coalesce(sum(1 - weight), 0) + 2),
           (coalesce(sum(weight), 0) + 1) / (count(weight) + 2)
    FROM (
        SELECT iteration, field, agrees,
               match_share * product(if(agrees, m_prob, 1 - m_prob)) OVER pair AS as_match,
               (1 - match_share) * product(if(agrees, u_prob, 1 - u_prob)) OVER pair AS as_other,
               if(agrees IS NULL, NULL, as_match / (as_match + as_other)) AS weight
        FROM estimates LEFT JOIN agreements USING (field)
        WHERE iteration < 20
        WINDOW pair AS (PARTITION BY ccn, npi)
    )
    GROUP BY iteration, field
)
SELECT * EXCLUDE (iteration) FROM estimates WHERE iteration = 20
