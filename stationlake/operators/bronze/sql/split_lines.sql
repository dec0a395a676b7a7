-- Every line that is not blank, with its fields as a list.
SELECT
    source_file,
    line_no,
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM (
    SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line
    FROM csv_lines
)
WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]*')
