SELECT unnest(min(row))
FROM (
    SELECT prvdr_num AS ccn, nullif(fac_name, '') AS name, nullif(st_adr, '') AS addr,
           nullif(city_name, '') AS city, nullif(state_cd, '') AS state, nullif(zip_cd, '') AS zip,
           {zip5(zip_cd)} AS zip5, nullif(prvdr_ctgry_cd, '') AS category
    FROM facilities
) AS row
GROUP BY ccn
