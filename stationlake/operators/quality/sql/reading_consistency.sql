WITH pairs AS (
    SELECT
        station_code,
        unnest([
            {'check_name': 'dew_point_above_temperature', 'a': dew_point, 'b': temperature},
            {'check_name': 'wind_above_gust', 'a': wind_speed, 'b': wind_gust},
            {'check_name': 'temperature_min_above_max', 'a': temperature_min, 'b': temperature_max},
            {'check_name': 'dew_point_min_above_max', 'a': dew_point_min, 'b': dew_point_max},
            {'check_name': 'humidity_min_above_max', 'a': humidity_min, 'b': humidity_max},
            {'check_name': 'pressure_min_above_max', 'a': pressure_min, 'b': pressure_max}
        ], recursive := true)
    FROM fact_hourly_observation JOIN dim_location USING (location_key)
)
SELECT
    station_code,
    check_name,
    count(*) FILTER (a <> -9999 AND b <> -9999) AS tested,
    count(*) FILTER (a <> -9999 AND b <> -9999 AND a > b) AS failed,
    failed / nullif(tested, 0) AS failure_rate
FROM pairs
GROUP BY station_code, check_name
