-- Cleans each row of the named registry-shaped table; its other columns follow the 15 cleaned ones.
SELECT npi,
       nullif(entity_type, '') AS entity_type,
       CASE entity_type WHEN '1' THEN 'Individual (Type 1)' WHEN '2' THEN 'Organization (Type 2)'
            ELSE 'Unknown' END AS type_label,
       nullif(org_name, '') AS org_name,
       trim(concat(first_name, ' ', last_name), ' ') AS individual_name,
       nullif(COLUMNS('^(is_sole_prop|is_subpart|parent_lbn)$'), ''),
       nullif(COLUMNS('^(addr1|city|state|zip)$'), ''),
       {zip5(zip)} AS zip5,
       list_append(list_filter(codes, lambda code, slot: code <> '' AND switches[slot] = 'Y'),
                   nullif(codes[$2], ''))[1] AS primary_taxonomy,
       {tin_status(ein)} AS tin_status,
       update_id, updated_at
FROM (
    SELECT *, [*COLUMNS('taxonomy_code_')] AS codes, [*COLUMNS('taxonomy_switch_')] AS switches
    FROM $1
    UNION ALL BY NAME
    SELECT NULL::BIGINT AS update_id, NULL::TIMESTAMPTZ AS updated_at WHERE false
)
