WITH events AS (
    SELECT date_time_key, region, state, count(*) AS events FROM ${gold_extreme_events} GROUP BY ALL
)
SELECT
    w.date_time_key, date, hour, w.region, w.state,
    avg_temp, min_temp, max_temp, w.total_rainfall, wind_speed, max_gust,
    drought_index, flood_risk, coalesce(events, 0) AS extreme_events
FROM ${gold_weather_aggregate} w
LEFT JOIN dim_date_time d ON d.date_time_key = w.date_time_key
LEFT JOIN ${gold_precipitation} p ON p.date_time_key = w.date_time_key
    AND p.region IS NOT DISTINCT FROM w.region AND p.state IS NOT DISTINCT FROM w.state
LEFT JOIN events e ON e.date_time_key = w.date_time_key
    AND e.region IS NOT DISTINCT FROM w.region AND e.state IS NOT DISTINCT FROM w.state
