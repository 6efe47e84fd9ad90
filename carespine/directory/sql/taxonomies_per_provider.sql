SELECT npi, all_taxonomies, taxonomy_count FROM {master} WHERE taxonomy_count > 0
