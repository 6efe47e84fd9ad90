-- A line is well-formed if the fields found in it add up to the whole line; else it has no fields.
SELECT file_name, line_no,
       CASE WHEN array_to_string(raw, '') = line_text || ',' THEN list_transform(raw, lambda field:
           if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])) END AS fields
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS raw
    FROM registry_lines
)
