WITH both_folders AS (
    SELECT * REPLACE ('earlier/' || trim(source_file, ' ') AS source_file) FROM bronze_readings
    UNION ALL
    SELECT * REPLACE ('new/' || trim(source_file, ' ') AS source_file) FROM ${ingest_bronze}
), parts AS (
    WITH bronze_readings AS (SELECT * FROM both_folders)
    SELECT
        region, state, month, year, source_file,
        count(*) AS readings,
        sum(temperature::DECIMAL(18, 6)) AS temperatures,
        round(sum(rainfall_hourly::DECIMAL(18, 6)), 2)::DOUBLE AS total_rainfall
    FROM ${bronze_to_silver}
    LEFT JOIN ${silver_dim_date_time} USING (date_time_key)
    LEFT JOIN ${silver_dim_location} USING (location_key)
    GROUP BY ALL
)
SELECT
    region, state, month, year,
    split_part(source_file, '/', 1) AS folder,
    source_file[len(folder) + 2:] AS file_name,
    readings,
    readings / sum(readings) OVER (PARTITION BY region, state, month, year) AS share,
    round((temperatures * 100)::DOUBLE / readings) / 100 AS avg_temp,
    total_rainfall
FROM parts
