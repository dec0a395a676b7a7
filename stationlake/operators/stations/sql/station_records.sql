WITH candidates AS (
    SELECT
        station_code,
        observed_at,
        unnest(['hottest', 'coldest', 'driest', 'wettest', 'windiest']) AS record_type,
        unnest([temperature, temperature, humidity, rainfall_hourly, wind_gust]) AS record_value,
        unnest([1, -1, -1, 1, 1]) AS direction
    FROM ${timed_observations}
)
SELECT
    station_code, record_type, record_value,
    min(observed_at) AS first_at,
    max(observed_at) AS last_at,
    count(DISTINCT observed_at) AS times_reached
FROM (
    SELECT * FROM candidates
    WHERE record_value <> -9999
    QUALIFY 1 = rank() OVER (
        PARTITION BY station_code, record_type ORDER BY record_value * direction DESC
    )
)
GROUP BY ALL
