SELECT DISTINCT ON (station_code)
    station_code,
    date + to_hours(try_cast(hour[:2] AS INT)) AS observed_at,
    source_file, observation_id, temperature, humidity, wind_speed, alert_type, severity
FROM ${clean_readings}
WHERE regexp_full_match(hour, '([01][0-9]|2[0-3]):00')
ORDER BY
    observed_at DESC, source_file DESC, observation_id DESC, temperature DESC, humidity DESC,
    wind_speed DESC
