WITH providers AS {dim_npi}
FROM {master_of}
