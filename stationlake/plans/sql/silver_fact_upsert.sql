WITH winners AS (
    SELECT * EXCLUDE arrived_at
    FROM ${bronze_to_silver} LEFT JOIN source_files USING (source_file)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY fact_key
        ORDER BY
            arrived_at DESC, source_file DESC, rainfall_hourly DESC, pressure DESC,
            pressure_max DESC, pressure_min DESC, solar_radiation DESC, temperature DESC,
            temperature_max DESC, temperature_min DESC, dew_point DESC, dew_point_max DESC,
            dew_point_min DESC, humidity DESC, humidity_max DESC, humidity_min DESC,
            wind_direction DESC, wind_speed DESC, wind_gust DESC
    )
)
SELECT * FROM fact_hourly_observation WHERE fact_key NOT IN (SELECT fact_key FROM winners)
UNION ALL BY NAME
SELECT * FROM winners
