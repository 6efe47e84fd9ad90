-- The listed words are the legal forms and fillers that matching ignores.
list_filter(
    string_split(regexp_replace(upper(coalesce($1, '')), '[^A-Z0-9]', ' ', 'g'), ' '),
    lambda word: word NOT IN ('', 'INC', 'LLC', 'LLP', 'PC', 'PA', 'LTD', 'CO', 'THE', 'OF', 'AND',
                              'CORP', 'CORPORATION', 'GROUP', 'ASSOC', 'ASSOCIATES'))
