coalesce(array_to_string(list_sort({name_words($1)}), ' '), '')
