SELECT ind_npi AS npi,
       list_aggregate(list_sort(list_distinct(list(bill_npi))), 'listagg', '; ')
           AS reassigns_to_billing_npis,
       concat(list_aggregate(list_sort(list_distinct(list(bill_org_name))), 'listagg', '; '))
           AS reassigns_to_billing_orgs,
       len(list_distinct(list(bill_npi))) AS reassignment_out_count
FROM {rel_reassignment} SEMI JOIN {billing_links} USING (ind_npi, bill_npi)
GROUP BY ALL
