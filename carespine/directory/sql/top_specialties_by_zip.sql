SELECT zip5,
       row_number() OVER (PARTITION BY zip5 ORDER BY count(*) DESC, primary_taxonomy)::INT AS place,
       primary_taxonomy, count(*) AS provider_count,
       count(*) / sum(count(*)) OVER (PARTITION BY zip5) AS zip_share,
       sum(count(*)) OVER (PARTITION BY primary_taxonomy) / sum(count(*)) OVER () AS national_share
FROM {dim_npi}
WHERE entity_type = '1' AND zip5 <> '' AND primary_taxonomy IS NOT NULL
GROUP BY zip5, primary_taxonomy
QUALIFY place <= 3
