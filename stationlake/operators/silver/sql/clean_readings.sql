SELECT DISTINCT *
FROM ${labelled_readings}
WHERE date IS NOT NULL AND hour IS NOT NULL AND station_code IS NOT NULL
    AND coalesce(rainfall_hourly, 0) >= 0
    AND coalesce(pressure, 0) >= 0
    AND coalesce(solar_radiation, 0) >= 0
    AND coalesce(wind_speed, 0) >= 0
    AND temperature BETWEEN -20 AND 60
    AND humidity BETWEEN 0 AND 100
