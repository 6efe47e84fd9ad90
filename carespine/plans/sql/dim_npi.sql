WITH identities AS {identity_rows(npi_registry, 1)}
FROM {first_identities}
