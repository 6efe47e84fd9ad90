-- Every facility with every organization in its ZIP of the caller's table "providers", scored.
WITH organizations AS MATERIALIZED (
    SELECT * EXCLUDE (city, state, zip), {name_key(org_name)} AS right_key
    FROM providers
    WHERE entity_type = '2'
), pairs AS MATERIALIZED (
    FROM {keyed_facilities} JOIN organizations USING (zip5)
), scored AS MATERIALIZED {scored_pairs}
FROM scored
