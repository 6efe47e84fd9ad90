WITH npi_registry AS (FROM main.npi_registry WHERE state = 'NY'),
     facilities AS (FROM main.facilities WHERE state_cd = 'NY')
FROM {master}
