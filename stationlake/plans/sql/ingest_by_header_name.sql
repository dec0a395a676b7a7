WITH lines AS ${split_lines}, headers AS (
    SELECT source_file, fields AS header, ${expected_header} AS expected
    FROM lines
    WHERE line_no = 1
), records AS (
    SELECT source_file, [lines.fields[list_position(header, name)] FOR name IN expected] AS fields
    FROM lines JOIN headers USING (source_file)
    WHERE line_no <> 1
)
SELECT * EXCLUDE is_valid FROM ${validated_records} WHERE is_valid
