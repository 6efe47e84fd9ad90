WITH located AS MATERIALIZED (
    SELECT npi, zip5, {address_key(addr1)} AS address, right_key AS key
    FROM {keyed_organizations}
    WHERE zip5 <> '' AND address <> ''
), pairs AS MATERIALIZED (
    SELECT a.npi, b.npi AS other, a.key AS left_key, b.key AS right_key
    FROM located AS a JOIN located AS b USING (zip5, address)
), related AS MATERIALIZED (
    SELECT npi, other FROM {scored_pairs} WHERE match_score >= 88
)
SELECT npi, lowest AS cluster_npi, count(*) OVER (PARTITION BY lowest) AS cluster_size,
       count(DISTINCT key) OVER (PARTITION BY lowest) AS name_count
FROM {lowest_connected} JOIN located USING (npi)
QUALIFY cluster_size >= 2
