trim(regexp_replace(upper(coalesce($1, '')), '[^A-Z0-9]+', ' ', 'g'))
