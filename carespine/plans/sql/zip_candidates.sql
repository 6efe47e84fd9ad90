WITH providers AS {dim_npi}
FROM {candidates_among}
