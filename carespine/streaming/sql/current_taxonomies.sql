WITH refreshed AS {refreshed_registry}
SELECT npi, taxonomy_code, is_primary, slot, update_id
FROM {registry_slots(refreshed)}
WHERE taxonomy_code IS NOT NULL
