WITH latest AS {latest_updates}
FROM {dim_npi} ANTI JOIN latest USING (npi)
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at) FROM {identity_rows(latest, 1)}
