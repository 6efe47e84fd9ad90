SELECT ccn, npi, match_score, category,
       CASE WHEN match_score = 100 THEN 'exact' WHEN match_score >= 95 THEN 'high'
            ELSE 'low' END AS score_band,
       count(*) OVER (PARTITION BY category, score_band) AS stratum_size,
       stratum_size / least(stratum_size, 10) AS weight
FROM {bridge_ccn_npi} JOIN {dim_ccn} USING (ccn)
QUALIFY row_number() OVER (PARTITION BY category, score_band ORDER BY sha256(ccn)) <= 10
