SELECT
    region, state, year, month,
    count(DISTINCT date) AS observed_days,
    count(DISTINCT date) FILTER (rainfall_hourly IS NOT NULL) AS measured_days,
    count(DISTINCT date) FILTER (rainfall_hourly > 0) AS rainy_days
FROM fact_hourly_observation
LEFT JOIN dim_date_time USING (date_time_key)
LEFT JOIN dim_location USING (location_key)
GROUP BY ALL
