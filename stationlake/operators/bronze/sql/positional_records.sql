-- Every delivered record, bound by position and validated.
WITH records AS (SELECT * FROM ${split_lines} WHERE line_no <> 1)
SELECT * FROM ${validated_records}
