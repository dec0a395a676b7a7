WITH lines AS ${split_lines}, headers AS (
    SELECT source_file, coalesce(fields, []) AS header, ${expected_header} AS expected
    FROM (SELECT DISTINCT source_file FROM csv_lines)
    LEFT JOIN (SELECT * FROM lines WHERE line_no = 1) USING (source_file)
)
SELECT
    source_file,
    CASE
        WHEN len(header) = 0 THEN 'missing'
        WHEN header = expected THEN 'ok'
        WHEN list_sort(header) = list_sort(expected) THEN 'reordered'
        ELSE 'different'
    END AS header_status,
    len([name FOR name IN expected IF NOT list_contains(header, name)])::INT AS missing_columns,
    len([name FOR name IN header IF NOT list_contains(expected, name)])::INT AS extra_columns,
    count(fields) AS records,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records
FROM headers
LEFT JOIN (SELECT * FROM lines WHERE line_no <> 1) USING (source_file)
GROUP BY ALL
