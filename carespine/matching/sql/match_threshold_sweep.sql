WITH thresholds AS (SELECT range::INT AS threshold FROM range(75, 101)), outcomes AS (
    SELECT threshold, ccn, count(*) AS candidates, first(npi ORDER BY match_score DESC, npi) AS best
    FROM thresholds JOIN {zip_candidates} ON 100 * (n - d) >= threshold * n
    GROUP BY threshold, ccn
)
SELECT threshold, count(ccn) AS bridged, (SELECT count(*) FROM {dim_ccn}) - count(ccn) AS unbridged,
       count(*) FILTER (candidates > 1) AS ambiguous, count(DISTINCT best) AS linked_npis
FROM thresholds LEFT JOIN outcomes USING (threshold)
GROUP BY threshold
