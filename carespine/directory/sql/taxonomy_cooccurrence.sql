WITH held AS (
    SELECT npi, taxonomy_code AS code, count(*) OVER (PARTITION BY taxonomy_code) AS holders
    FROM {bridge_npi_taxonomy}
    GROUP BY npi, taxonomy_code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS npi_count,
       a.holders AS count_a, b.holders AS count_b,
       count(*) * (SELECT count(DISTINCT npi) FROM held) / (a.holders * b.holders) AS lift
FROM held AS a JOIN held AS b ON a.npi = b.npi AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
