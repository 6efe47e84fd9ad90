SELECT npi, name_key, min(npi) OVER alike AS group_npi, count(*) OVER alike AS group_size
FROM (
    SELECT *, trim(regexp_replace(upper(individual_name), '[ \t]+', ' ', 'g'), ' ') AS name_key
    FROM {dim_npi}
)
WHERE entity_type = '1' AND name_key <> '' AND zip5 <> '' AND primary_taxonomy IS NOT NULL
WINDOW alike AS (PARTITION BY name_key, zip5, primary_taxonomy)
QUALIFY group_size >= 2
