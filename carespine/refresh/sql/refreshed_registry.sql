FROM main.npi_registry ANTI JOIN registry_updates USING (npi)
UNION ALL BY NAME
FROM {latest_updates}
