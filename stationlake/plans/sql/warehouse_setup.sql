SELECT * FROM (VALUES
    ('silver', 'fact_hourly_observation', 24, (SELECT count(*) FROM fact_hourly_observation),
        'date_time_key,location_key'),
    ('silver', 'dim_location', 6, (SELECT count(*) FROM dim_location), 'location_key'),
    ('silver', 'dim_date_time', 7, (SELECT count(*) FROM dim_date_time), 'date,hour'),
    ('silver', 'dim_weather_condition', 4, (SELECT count(*) FROM dim_weather_condition),
        'condition_key'),
    ('silver', 'dim_alert', 3, (SELECT count(*) FROM dim_alert), 'alert_key'),
    ('gold', 'fact_weather_aggregate', 10, 0, 'date_time_key'),
    ('gold', 'fact_precipitation_analysis', 6, 0, 'date_time_key'),
    ('gold', 'fact_weather_monthly', 7, 0, 'date_time_key'),
    ('gold', 'fact_extreme_events', 6, 0, 'date_time_key,event_type'),
    ('gold', 'fact_monthly_climate_snapshot', 8, 0, NULL),
    ('gold', 'fact_regional_risk_daily_snapshot', 8, 0, NULL),
    ('gold', 'fact_extreme_event_yearly_snapshot', 6, 0, NULL)
) tables(layer, table_name, column_count, row_count, sorted_by)
