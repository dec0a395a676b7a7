WITH remaining AS (
    SELECT * FROM bronze_readings
    WHERE trim(source_file, ' ') IN (SELECT trim(source_file, ' ') FROM source_files)
), counts_before AS ${daily_warehouse_refresh}, counts_after AS (
    WITH bronze_readings AS (SELECT * FROM remaining) SELECT * FROM ${daily_warehouse_refresh}
), totals AS (
    WITH bronze_readings AS (SELECT * FROM remaining),
    fact_hourly_observation AS ${bronze_to_silver},
    dim_location AS ${silver_dim_location},
    dim_date_time AS ${silver_dim_date_time},
    dim_alert AS (
        SELECT DISTINCT alert_key, alert_type, severity FROM ${silver_condition_alert_dims}
    )
    SELECT table_name, control_total FROM ${silver_to_gold}
)
SELECT layer, table_name, a.row_count, b.row_count - a.row_count AS removed_rows, control_total
FROM counts_before b JOIN counts_after a USING (layer, table_name) LEFT JOIN totals USING (table_name)
