SELECT *, {name_key(org_name)} AS right_key FROM {dim_npi} WHERE entity_type = '2'
