SELECT
    source_file,
    count(is_valid) AS input_count,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (NOT is_valid) AS invalid_count,
    count(is_valid) FILTER (parsed_date IS NULL) AS bad_date_count,
    count(is_valid) FILTER (coalesce(region, '') = '') AS bad_region_count
FROM (SELECT DISTINCT source_file FROM csv_lines)
LEFT JOIN ${positional_records} USING (source_file)
GROUP BY source_file
