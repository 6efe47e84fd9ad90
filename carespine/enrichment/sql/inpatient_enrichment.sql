SELECT npi, data_year, count(DISTINCT ccn) AS facility_count, count(DISTINCT drg_code) AS drg_count,
       coalesce(sum(cases), 0)::BIGINT AS discharges,
       coalesce(sum(cases * avg_payment::DECIMAL(24, 2)), 0)::DECIMAL(28, 2) AS total_payment,
       first(drg_code ORDER BY group_cases DESC, drg_code) AS top_drg
FROM (
    SELECT *, discharges AS cases,
           coalesce(sum(discharges) OVER (PARTITION BY npi, data_year, drg_code), 0) AS group_cases
    FROM (SELECT DISTINCT * FROM inpatient_services) LEFT JOIN {bridge_ccn_npi} USING (ccn)
)
GROUP BY npi, data_year
