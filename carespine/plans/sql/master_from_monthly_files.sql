WITH first_slot AS (
    SELECT min(slot) AS slot
    FROM {split_lines}, range(1, 16) AS slots(slot)
    WHERE line_no = 1 AND list_contains(fields, 'Healthcare Provider Taxonomy Code_' || slot)
), npi_registry AS (
    SELECT *, (FROM first_slot) AS fallback_slot FROM {registry_rows}
), identities AS {identity_rows(npi_registry, fallback_slot)},
providers AS {first_identities}
FROM {master_of}
