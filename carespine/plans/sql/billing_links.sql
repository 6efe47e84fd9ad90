SELECT DISTINCT ind_npi, bill_npi
FROM {rel_reassignment}
WHERE ind_npi IS NOT NULL AND bill_npi IS NOT NULL
