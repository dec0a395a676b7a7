-- Fact rows that have both a date and a location.
SELECT *
FROM fact_hourly_observation
JOIN dim_date_time USING (date_time_key)
JOIN dim_location USING (location_key)
