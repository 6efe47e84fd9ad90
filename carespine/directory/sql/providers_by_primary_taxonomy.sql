SELECT npi, org_name, city, state FROM {dim_npi} WHERE primary_taxonomy = '282N00000X'
