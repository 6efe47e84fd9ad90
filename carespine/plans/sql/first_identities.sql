-- Of the caller's table "identities", the row of each NPI that sorts first.
SELECT unnest(min(row))
FROM (SELECT * EXCLUDE (update_id, updated_at) FROM identities) AS row
GROUP BY npi
