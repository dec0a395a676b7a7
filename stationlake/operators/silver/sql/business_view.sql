SELECT
    f.*, t.* EXCLUDE date_time_key, l.* EXCLUDE location_key, c.* EXCLUDE condition_key,
    a.* EXCLUDE alert_key
FROM fact_hourly_observation f
LEFT JOIN dim_date_time t ON f.date_time_key = t.date_time_key
LEFT JOIN dim_location l ON f.location_key = l.location_key
LEFT JOIN dim_weather_condition c ON f.condition_key = c.condition_key
LEFT JOIN dim_alert a ON f.alert_key = a.alert_key
