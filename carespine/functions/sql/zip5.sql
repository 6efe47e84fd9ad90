left(replace(trim(coalesce($1, ''), ' '), '-', ''), 5)
