WITH claims AS (SELECT DISTINCT *, epoch_us(service_date) AS instant FROM payer_claims),
history AS (
    SELECT *, coalesce(epoch_us(valid_from), -9e18::BIGINT) AS since,
           coalesce(epoch_us(valid_to), 9e18::BIGINT) AS until
    FROM {provider_history}
    WHERE npi <> ''
)
SELECT claim_id,
       b.version_no AS billing_version_no, b.org_name AS billing_org_name, b.addr1 AS billing_addr1,
       r.version_no AS rendering_version_no, r.state AS rendering_state,
       r.primary_taxonomy AS rendering_taxonomy
FROM claims
LEFT JOIN history AS b ON b.npi = billing_npi AND b.since <= instant AND instant < b.until
LEFT JOIN history AS r ON r.npi = rendering_npi AND r.since <= instant AND instant < r.until
