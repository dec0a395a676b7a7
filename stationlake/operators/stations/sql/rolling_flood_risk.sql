SELECT
    *,
    round(sum(rainfall::DECIMAL(38, 9)) OVER one_day, 2)::DOUBLE AS rain_24h,
    round(sum(rainfall::DECIMAL(38, 9)) OVER three_days, 2)::DOUBLE AS rain_72h,
    count(*) OVER one_day AS hours_24h,
    CASE WHEN rain_24h > 100 THEN 1 WHEN rain_24h > 50 THEN 0.5 ELSE 0 END::DOUBLE AS flood_risk
FROM (
    SELECT station_code, observed_at, max(rainfall_hourly) AS rainfall
    FROM ${timed_observations}
    WHERE rainfall_hourly IS NOT NULL
    GROUP BY ALL
)
WINDOW
    one_day AS (PARTITION BY station_code ORDER BY observed_at RANGE INTERVAL 23 HOURS PRECEDING),
    three_days AS (PARTITION BY station_code ORDER BY observed_at RANGE INTERVAL 71 HOURS PRECEDING)
