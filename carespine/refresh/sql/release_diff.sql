WITH earlier AS {dim_npi}, later AS (SELECT * EXCLUDE (update_id) FROM {updated_identities})
SELECT npi, column_name, old.value AS old_value, new.value AS new_value,
       CASE WHEN old.active = new.active THEN 'changed' WHEN old.active THEN 'deactivated'
            ELSE 'reactivated' END AS change_type
FROM {identity_cells(earlier)} AS old JOIN {identity_cells(later)} AS new USING (npi, column_name)
WHERE old.value IS DISTINCT FROM new.value
UNION ALL
SELECT npi, 'npi', NULL, npi, 'added' FROM later ANTI JOIN earlier USING (npi)
