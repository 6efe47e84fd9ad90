SELECT ind_status, bill_status, count(*) AS source_rows,
       count(DISTINCT (ind_id, bill_id)) AS distinct_links
FROM (
    SELECT *, {id_status(ind_id)} AS ind_status, {id_status(bill_id)} AS bill_status
    FROM (
        SELECT nullif(reasgn_bnft_enrlmt_id, '') AS ind_id,
               nullif(rcv_bnft_enrlmt_id, '') AS bill_id
        FROM reassignments
    )
)
GROUP BY ind_status, bill_status
