SELECT
    *,
    CASE WHEN total_rainfall < 20 THEN 0.9 WHEN total_rainfall < 50 THEN 0.5 ELSE 0.1 END::DOUBLE
        AS drought_index,
    CASE WHEN total_rainfall > 100 THEN 1 WHEN total_rainfall > 50 THEN 0.5 ELSE 0 END::DOUBLE
        AS flood_risk
FROM (
    SELECT
        date_time_key, region, state,
        round(sum(rainfall_hourly::DECIMAL(38, 9)), 2)::DOUBLE AS total_rainfall
    FROM fact_hourly_observation LEFT JOIN dim_location USING (location_key)
    GROUP BY ALL
)
