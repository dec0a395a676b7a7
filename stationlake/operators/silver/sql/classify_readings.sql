SELECT
    source_file, observation_id, station_code, date, hour, temperature, humidity, wind_speed,
    temp_category, humidity_category, wind_level, alert_type, severity
FROM ${labelled_readings}
