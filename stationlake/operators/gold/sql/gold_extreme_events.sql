SELECT date_time_key, region, state, alert_type AS event_type, 1 AS duration, severity
FROM fact_hourly_observation
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_alert USING (alert_key)
WHERE alert_type <> 'normal'
