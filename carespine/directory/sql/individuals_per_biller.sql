SELECT bill_npi AS npi, listagg(ind_npi, '; ' ORDER BY ind_npi) AS receives_reassignment_from_npis,
       count(*) AS reassignment_in_count
FROM {billing_links}
GROUP BY ALL
