WITH names AS (
    SELECT *, list_distinct({name_words(raw_name)}) AS words FROM {named_records} WHERE words <> []
)
SELECT word,
       count(*) FILTER (side = 'organization') AS org_count,
       count(*) FILTER (side = 'facility') AS facility_count,
       count(*) / (SELECT count(*) FROM names) AS name_share,
       count(DISTINCT nullif(zip5, '')) AS zip_count
FROM (SELECT *, unnest(words) AS word FROM names)
GROUP BY word
HAVING 200 * count(*) >= (SELECT count(*) FROM names)
