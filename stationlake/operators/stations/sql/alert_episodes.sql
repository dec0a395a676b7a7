SELECT
    station_code, alert_type,
    min(observed_at) AS first_hour,
    max(observed_at) AS last_hour,
    count(DISTINCT observed_at) AS duration_hours,
    max(temperature) AS max_temp,
    max(humidity) AS max_humidity,
    max(wind_speed) AS max_wind_speed
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY station_code, alert_type ORDER BY observed_at) AS nth
    FROM ${timed_observations} JOIN dim_alert USING (alert_key)
    WHERE alert_type <> 'normal'
)
GROUP BY station_code, alert_type, observed_at - to_hours(nth)
