WITH providers AS {dim_npi}
FROM {links_among}
