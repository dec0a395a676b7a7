WITH windows AS (
    SELECT
        region, state, window_start,
        window_start + INTERVAL 24 HOURS AS window_end,
        count(*) AS observations,
        round(sum(rainfall_hourly::DECIMAL(38, 9)), 2)::DOUBLE AS total_rainfall
    FROM (
        SELECT *, date + to_hours((hour(observed_at) // 6 - unnest(range(4))) * 6) AS window_start
        FROM ${timed_observations}
        WHERE rainfall_hourly IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN total_rainfall > 100 THEN 1 WHEN total_rainfall > 50 THEN 0.5 ELSE 0 END::DOUBLE
        AS flood_risk
FROM windows
