SELECT state, count(*) AS org_count
FROM {keyed_organizations}
GROUP BY state
ORDER BY org_count DESC, state NULLS LAST
