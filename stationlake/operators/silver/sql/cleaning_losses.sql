SELECT
    region,
    year(date)::INT AS year,
    month(date)::INT AS month,
    CASE
        WHEN copy > 0 THEN 'duplicate'
        WHEN date IS NULL OR hour IS NULL OR station_code IS NULL THEN 'missing_key'
        WHEN rainfall_hourly < 0 OR pressure < 0 OR solar_radiation < 0 OR humidity < 0
            OR wind_speed < 0 THEN 'negative_value'
        WHEN temperature IS NULL OR temperature < -20 OR temperature > 60 THEN 'bad_temperature'
        WHEN humidity IS NULL OR humidity > 100 THEN 'bad_humidity'
        ELSE 'kept'
    END AS outcome,
    count(*) AS readings
FROM (
    SELECT *, unnest(range(copies)) AS copy
    FROM (SELECT *, count(*) AS copies FROM ${standardize_readings} GROUP BY ALL)
)
GROUP BY ALL
