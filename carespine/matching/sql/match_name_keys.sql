SELECT side, record_id, raw_name, {match_name(raw_name)} AS match_name,
       {name_key(raw_name)} AS sort_key
FROM {named_records}
