-- The location key is looked up by a join here, which no incomplete position survives.
WITH keyed AS (
    SELECT *, sha256(date::VARCHAR || '||' || hour) AS date_time_key
    FROM ${clean_readings}
    LEFT JOIN ${silver_dim_location} USING (station_code, region, state, latitude, longitude)
)
SELECT
    sha256(concat_ws('||', observation_id, date_time_key, location_key)) AS fact_key,
    observation_id,
    date_time_key,
    location_key,
    sha256(concat_ws('||', temp_category, humidity_category, wind_level)) AS condition_key,
    sha256(concat_ws('||', alert_type, severity)) AS alert_key,
    source_file, rainfall_hourly, pressure, pressure_max, pressure_min, solar_radiation,
    temperature, temperature_max, temperature_min, dew_point, dew_point_max, dew_point_min,
    humidity, humidity_max, humidity_min, wind_direction, wind_speed, wind_gust
FROM keyed
