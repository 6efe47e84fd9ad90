coalesce(array_to_string({name_words($1)}, ' '), '')
