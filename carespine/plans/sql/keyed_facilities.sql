SELECT *, {name_key(name)} AS left_key FROM {dim_ccn}
