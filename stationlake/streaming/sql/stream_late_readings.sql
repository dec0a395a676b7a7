WITH listed AS (
    SELECT trim(station_code, ' ') AS station_code, parsed_date, arrived_at
    FROM bronze_readings JOIN source_files USING (source_file)
    WHERE station_code IS NOT NULL
), marked AS (
    SELECT *, max(parsed_date) OVER earlier AS mark
    FROM listed
    WINDOW earlier AS (
        PARTITION BY station_code ORDER BY arrived_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    )
)
SELECT
    station_code,
    count(*) AS readings,
    count(*) FILTER (parsed_date < mark) AS late_readings,
    greatest(max(mark - parsed_date), 0)::INT AS max_days_behind,
    max(parsed_date) AS newest_date
FROM marked
GROUP BY station_code
