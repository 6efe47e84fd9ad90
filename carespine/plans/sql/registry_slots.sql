-- All 15 slots of each row of the named registry-shaped table, filled or not.
SELECT * EXCLUDE (codes, switches, slot),
       nullif(codes[slot], '') AS taxonomy_code,
       switches[slot] IS NOT DISTINCT FROM 'Y' AS is_primary,
       slot::INT AS slot
FROM (
    SELECT *, row_number() OVER () AS source_row,
           [*COLUMNS('taxonomy_code_')] AS codes, [*COLUMNS('taxonomy_switch_')] AS switches,
           unnest(range(1, 16)) AS slot
    FROM $1
)
