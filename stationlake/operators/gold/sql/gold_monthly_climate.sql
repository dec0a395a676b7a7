WITH readings AS (
    SELECT *
    FROM fact_hourly_observation
    LEFT JOIN dim_date_time USING (date_time_key)
    LEFT JOIN dim_location USING (location_key)
)
SELECT * FROM ${monthly_climate_of_readings}
