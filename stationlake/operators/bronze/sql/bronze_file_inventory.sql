SELECT
    source_file,
    CASE
        WHEN total IS NULL THEN 'no_rows' WHEN arrived_at IS NULL THEN 'unlisted' ELSE 'loaded'
    END AS status,
    arrived_at::DATE AS arrival_date,
    coalesce(total, 0) AS row_count,
    coalesce(total - different, 0) AS repeated_rows
FROM (SELECT source_file, count(*) AS total FROM bronze_readings GROUP BY ALL)
JOIN (
    SELECT source_file, count(*) AS different
    FROM (SELECT DISTINCT * FROM bronze_readings)
    GROUP BY ALL
) USING (source_file)
FULL JOIN source_files USING (source_file)
