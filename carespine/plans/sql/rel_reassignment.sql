WITH links AS (
    SELECT nullif(reasgn_bnft_enrlmt_id, '') AS reasgn_enrollment_id,
           nullif(rcv_bnft_enrlmt_id, '') AS rcv_enrollment_id
    FROM reassignments
), individuals AS (
    SELECT enrlmt_id AS reasgn_enrollment_id, nullif(npi, '') AS ind_npi,
           trim(concat(first_name, ' ', last_name), ' ') AS full_name
    FROM enrollments
), billers AS (
    SELECT enrlmt_id AS rcv_enrollment_id, nullif(npi, '') AS bill_npi,
           nullif(org_name, '') AS bill_org_name
    FROM enrollments
)
SELECT DISTINCT ind_npi, coalesce(full_name, '') AS ind_name, reasgn_enrollment_id,
       bill_npi, bill_org_name, rcv_enrollment_id
FROM links NATURAL LEFT JOIN individuals NATURAL LEFT JOIN billers
