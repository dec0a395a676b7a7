WITH counts AS (
    SELECT
        (count(*) = 0)::BIGINT AS empty_fact,
        count(*) - count(DISTINCT fact_key) AS repeated_fact_key,
        (SELECT count(*) - count(DISTINCT location_key) FROM dim_location) AS repeated_location_key,
        count(*) - count(location_key) AS null_location_key,
        count(*) - count(wind_speed) AS null_wind_speed,
        count(*) FILTER (date_time_key NOT IN (SELECT date_time_key FROM dim_date_time))
            AS orphan_date_time,
        count(location_key) FILTER (location_key NOT IN (SELECT location_key FROM dim_location))
            AS orphan_location,
        count(*) FILTER (condition_key NOT IN (SELECT condition_key FROM dim_weather_condition))
            AS orphan_condition,
        count(*) FILTER (alert_key NOT IN (SELECT alert_key FROM dim_alert)) AS orphan_alert,
        count(*) FILTER (-9999 IN (
            rainfall_hourly, pressure, pressure_max, pressure_min, solar_radiation, temperature,
            temperature_max, temperature_min, dew_point, dew_point_max, dew_point_min, humidity,
            humidity_max, humidity_min, wind_direction, wind_speed, wind_gust
        )) AS missing_code,
        count(*) FILTER (nullif(temperature_min, -9999) > nullif(temperature_max, -9999))
            AS min_above_max,
        (
            SELECT count(*) FROM dim_weather_condition
            WHERE temp_category NOT IN ('cold', 'normal', 'hot')
                OR humidity_category NOT IN ('dry', 'normal', 'humid')
                OR wind_level NOT IN ('low', 'medium', 'high')
        ) + (
            SELECT count(*) FROM dim_alert
            WHERE alert_type NOT IN ('normal', 'heatwave', 'storm_risk', 'windstorm')
                OR severity NOT IN ('low', 'medium', 'high')
        ) AS unknown_label
    FROM fact_hourly_observation
)
SELECT *, violations = 0 AS passed, rule IN ('empty_fact', 'unknown_label') AS blocking
FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(*)))
