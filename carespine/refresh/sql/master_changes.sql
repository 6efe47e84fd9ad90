WITH old AS {master}, new AS (WITH npi_registry AS {refreshed_registry} FROM {master})
SELECT *, if(npi IN (SELECT npi FROM old), 'update', 'insert') AS change_type
FROM (FROM new EXCEPT FROM old)
