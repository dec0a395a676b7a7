-- Means are rounded in whole-number arithmetic on billionths.
WITH totals AS (
    SELECT
        date_time_key, region, state,
        sum((temperature * 1e9)::HUGEINT) AS temp_sum,
        count(temperature) AS temps,
        sum((wind_speed * 1e9)::HUGEINT) AS wind_sum,
        count(wind_speed) AS winds,
        min(temperature_min) AS min_temp,
        max(temperature_max) AS max_temp,
        round(sum(rainfall_hourly::DECIMAL(38, 9)), 2)::DOUBLE AS total_rainfall,
        max(wind_gust) AS max_gust,
        round(max(wind_direction)::DECIMAL(38, 9), 2)::DOUBLE::VARCHAR AS dominant_direction
    FROM fact_hourly_observation LEFT JOIN dim_location USING (location_key)
    GROUP BY ALL
)
SELECT
    date_time_key, region, state,
    sign(temp_sum) * ((abs(temp_sum) // temps + 5000000) // 10000000) / 100 AS avg_temp,
    min_temp, max_temp, total_rainfall,
    ((wind_sum // winds + 5000000) // 10000000) / 100 AS wind_speed,
    max_gust, dominant_direction
FROM totals
