WITH hours AS (
    SELECT station_code, observed_at, avg(temperature) AS temperature
    FROM ${timed_observations}
    GROUP BY ALL
), gaps AS (
    SELECT
        *,
        date_diff('hour', observed_at, lead(observed_at) OVER in_time) AS span,
        lead(temperature) OVER in_time AS next_temperature
    FROM hours
    WINDOW in_time AS (PARTITION BY station_code ORDER BY observed_at)
    QUALIFY span BETWEEN 2 AND 7
)
SELECT *, false AS is_filled FROM hours
UNION ALL
SELECT
    station_code,
    observed_at + to_hours(step),
    (temperature * (span - step) + next_temperature * step) / span,
    true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps)
