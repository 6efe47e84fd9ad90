SELECT date_trunc('week', make_timestamp(epoch_us(updated_at)))::DATE AS week_start,
       nullif(state, '') AS state,
       count(*) AS update_count, count(DISTINCT npi) AS npi_count,
       count(*) FILTER (entity_type = '2') AS org_update_count,
       count(*) FILTER (received_at > updated_at + INTERVAL 192 HOURS) AS late_count
FROM (SELECT DISTINCT * FROM registry_updates)
GROUP BY 1, 2
