-- A full gold load over the merged star, which hides the stored tables of the same names.
WITH merged_fact AS ${silver_fact_upsert},
merged_locations AS (SELECT * EXCLUDE is_new FROM ${silver_dimension_merge}),
merged_times AS (
    SELECT * FROM dim_date_time
    UNION ALL
    SELECT * FROM ${silver_dim_date_time} ANTI JOIN dim_date_time USING (date, hour)
), merged_alerts AS (
    SELECT * FROM dim_alert
    UNION ALL
    SELECT DISTINCT alert_key, alert_type, severity
    FROM ${silver_condition_alert_dims}
    ANTI JOIN dim_alert USING (alert_type)
)
SELECT * FROM (
    WITH fact_hourly_observation AS (SELECT * FROM merged_fact),
    dim_location AS (SELECT * FROM merged_locations),
    dim_date_time AS (SELECT * FROM merged_times),
    dim_alert AS (SELECT * FROM merged_alerts)
    SELECT * FROM ${silver_to_gold}
)
