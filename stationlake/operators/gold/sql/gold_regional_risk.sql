SELECT
    day, month, year, region, state, alert_type,
    count(alert_type)::INT AS cumulative_alert_duration,
    count(alert_type)::DOUBLE
        * max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 ELSE 0 END)
        AS risk_index_score
FROM fact_hourly_observation
LEFT JOIN dim_date_time USING (date_time_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_alert USING (alert_key)
GROUP BY ALL
