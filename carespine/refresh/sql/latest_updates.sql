FROM registry_updates
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY updated_at DESC, update_id DESC) = 1
