SELECT ['state_category', 'state', 'category', 'total'][grouping(state, category) + 1] AS grain,
       state, category, count(*) AS facility_count, count(npi) AS bridged,
       count(*) FILTER (match_score >= 95) AS high_confidence,
       count(npi) / nullif(count(*), 0) AS bridged_share, avg(match_score) AS mean_score
FROM {dim_ccn} LEFT JOIN {bridge_ccn_npi} USING (ccn)
GROUP BY CUBE (state, category)
