SELECT npi, taxonomy_code, is_primary, slot
FROM {registry_slots(npi_registry)}
WHERE taxonomy_code IS NOT NULL
