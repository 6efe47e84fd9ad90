WITH links AS (FROM {billing_links} WHERE ind_npi <> bill_npi)
SELECT ind_npi AS npi, bill_npi AS other FROM links UNION SELECT bill_npi, ind_npi FROM links
