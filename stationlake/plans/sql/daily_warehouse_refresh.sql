-- The star that bronze gives hides the stored tables of the same names.
WITH fact_hourly_observation AS ${bronze_to_silver},
dim_location AS ${silver_dim_location},
dim_date_time AS ${silver_dim_date_time},
pairings AS ${silver_condition_alert_dims},
dim_alert AS (SELECT DISTINCT alert_key, alert_type, severity FROM pairings)
SELECT 'bronze' AS layer, 'bronze_readings' AS table_name, count(*) AS row_count
FROM bronze_readings
UNION ALL SELECT 'silver', 'fact_hourly_observation', count(*) FROM fact_hourly_observation
UNION ALL SELECT 'silver', 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'silver', 'dim_date_time', count(*) FROM dim_date_time
UNION ALL SELECT 'silver', 'dim_weather_condition', count(DISTINCT condition_key) FROM pairings
UNION ALL SELECT 'silver', 'dim_alert', count(*) FROM dim_alert
UNION ALL SELECT 'gold', table_name, row_count FROM ${silver_to_gold}
