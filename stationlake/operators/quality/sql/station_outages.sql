SELECT
    station_code,
    previous + INTERVAL 1 HOUR AS first_missing,
    observed_at - INTERVAL 1 HOUR AS last_missing,
    date_diff('hour', previous, observed_at) - 1 AS missing_hours
FROM (
    SELECT *, lag(observed_at) OVER (PARTITION BY station_code ORDER BY observed_at) AS previous
    FROM ${timed_observations}
)
WHERE missing_hours > 0
