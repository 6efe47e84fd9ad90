WITH changes AS (
    FROM registry_updates
    QUALIFY row_number() OVER (PARTITION BY npi, updated_at ORDER BY update_id DESC) = 1
), records AS (
    SELECT npi, updated_at AS valid_from,
           struct_pack(entity_type, org_name, individual_name, addr1, state, zip5, primary_taxonomy)
               AS tracked
    FROM (FROM {dim_npi} UNION ALL BY NAME FROM {identity_rows(changes, 1)})
), starts AS (
    FROM records
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY npi ORDER BY valid_from NULLS FIRST)
)
SELECT npi, (row_number() OVER by_time)::INT AS version_no, valid_from,
       lead(valid_from) OVER by_time AS valid_to, unnest(tracked)
FROM starts
WINDOW by_time AS (PARTITION BY npi ORDER BY valid_from NULLS FIRST)
