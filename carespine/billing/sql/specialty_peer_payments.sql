WITH totals AS (
    SELECT rendering_npi AS npi, count(*) AS claim_count,
        coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_total
    FROM (SELECT DISTINCT * FROM payer_claims)
    WHERE rendering_npi <> ''
    GROUP BY ALL
)
SELECT npi, primary_taxonomy, claim_count, paid_total,
    count(*) OVER peers AS peer_count,
    median(paid_total::DOUBLE) OVER peers AS peer_median,
    (rank() OVER (peers ORDER BY paid_total) - 1) / count(*) OVER peers AS share_below
FROM {dim_npi} JOIN totals USING (npi)
WHERE entity_type = '1' AND primary_taxonomy IS NOT NULL
WINDOW peers AS (PARTITION BY primary_taxonomy)
