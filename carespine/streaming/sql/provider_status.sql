WITH events AS (
    SELECT *, lag(active) OVER (PARTITION BY npi ORDER BY updated_at, update_id) AS was_active
    FROM (SELECT DISTINCT npi, updated_at, update_id, (entity_type IN ('1', '2')) IS TRUE AS active
          FROM registry_updates)
)
SELECT npi, count(*) AS update_count, last(active ORDER BY updated_at, update_id) AS is_active,
       max(updated_at) FILTER (active IS DISTINCT FROM was_active) AS status_since,
       count(*) FILTER (NOT active AND was_active IS NOT FALSE) AS deactivation_count,
       count(*) FILTER (active AND NOT was_active) AS reactivation_count
FROM events
GROUP BY npi
