-- The star that bronze gives hides the stored tables of the same names.
WITH old_rows AS ${warehouse_rows}, new_rows AS (
    WITH fact_hourly_observation AS ${bronze_to_silver},
    dim_location AS ${silver_dim_location},
    dim_date_time AS ${silver_dim_date_time},
    pairings AS ${silver_condition_alert_dims},
    dim_alert AS (SELECT DISTINCT alert_key, alert_type, severity FROM pairings),
    dim_weather_condition AS (
        SELECT DISTINCT condition_key, temp_category, humidity_category, wind_level FROM pairings
    )
    SELECT * FROM ${warehouse_rows}
)
SELECT
    layer,
    table_name,
    coalesce(sum(o.copies), 0)::BIGINT AS rows_before,
    sum(greatest(coalesce(o.copies, 0) - coalesce(n.copies, 0), 0))::BIGINT AS rows_removed,
    sum(greatest(coalesce(n.copies, 0) - coalesce(o.copies, 0), 0))::BIGINT AS rows_added,
    coalesce(sum(n.copies), 0)::BIGINT AS rows_after
FROM old_rows o FULL JOIN new_rows n USING (layer, table_name, content)
GROUP BY ALL
