FROM (SELECT *, (entity_type IN ('1', '2')) IS TRUE AS active FROM $1)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (npi, active))))
