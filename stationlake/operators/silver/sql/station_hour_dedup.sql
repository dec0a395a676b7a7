SELECT
    station_code, date, hour, observation_id, source_file, temperature, humidity, rainfall_hourly,
    wind_speed, count(*) OVER (PARTITION BY station_code, date, hour) AS copies
FROM ${dated_observations}
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_code, date, hour
    ORDER BY observation_id, source_file, temperature, humidity, rainfall_hourly, wind_speed
)
