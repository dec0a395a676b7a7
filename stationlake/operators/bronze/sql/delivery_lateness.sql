SELECT
    lower(trim(region, ' ')) AS region,
    year(parsed_date)::INT AS year,
    month(parsed_date)::INT AS month,
    count(*) AS readings,
    count(*) - count(delay) AS unlisted_readings,
    count(*) FILTER (delay > 1) AS late_readings,
    avg(delay) AS avg_delay_days,
    max(delay)::INT AS max_delay_days
FROM (
    SELECT region, parsed_date, arrived_at::DATE - parsed_date AS delay
    FROM bronze_readings LEFT JOIN source_files USING (source_file)
)
GROUP BY ALL
