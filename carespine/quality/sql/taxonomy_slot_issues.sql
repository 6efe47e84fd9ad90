WITH labelled AS (
    SELECT npi,
           entity_type IN ('1', '2') AND count(taxonomy_code) = 0 AS no_code,
           count(taxonomy_code) > 0 AND count(taxonomy_code) FILTER (is_primary) = 0 AS no_primary,
           count(taxonomy_code) FILTER (is_primary) > 1 AS several_primary,
           bool_or(is_primary AND taxonomy_code IS NULL) AS primary_without_code,
           count(DISTINCT taxonomy_code) < count(taxonomy_code) AS repeated_code,
           min(slot) FILTER (taxonomy_code IS NULL) < max(slot) FILTER (taxonomy_code IS NOT NULL)
               AS slot_gap
    FROM {registry_slots(npi_registry)}
    GROUP BY source_row, npi, entity_type
)
SELECT npi, issue, count(*) AS source_rows
FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (npi)) INTO NAME issue VALUE found)
WHERE found
GROUP BY npi, issue
