WITH pairs AS MATERIALIZED (
    SELECT npi, ein, filer_name, tax_year, left_key, right_key
    FROM (SELECT *, {zip5(zip)} AS zip5, {name_key(filer_name)} AS left_key FROM nonprofit_filings)
    JOIN {keyed_organizations} USING (zip5)
    WHERE zip5 <> ''
), scored AS MATERIALIZED {scored_pairs}
SELECT npi, ein, filer_name, tax_year, match_score,
       count(DISTINCT ein) OVER (PARTITION BY npi) AS ein_count
FROM scored
WHERE match_score >= 88
QUALIFY row_number()
    OVER (PARTITION BY npi ORDER BY match_score DESC, tax_year DESC, ein, filer_name) = 1
