WITH hours AS (
    SELECT
        station_code,
        observed_at,
        max(temperature) AS temperature,
        max(temperature::DECIMAL(18, 9)) AS exact
    FROM ${timed_observations}
    GROUP BY ALL
), stuck AS (
    SELECT DISTINCT station_code, observed_at + to_hours(unnest(range(6))) AS observed_at
    FROM (
        SELECT * FROM hours
        QUALIFY 6 = count(*) OVER (
            PARTITION BY station_code, exact ORDER BY observed_at
            RANGE BETWEEN CURRENT ROW AND INTERVAL 5 HOURS FOLLOWING
        )
    )
)
SELECT station_code, observed_at, temperature, 'stuck' AS flag
FROM hours JOIN stuck USING (station_code, observed_at)
UNION ALL
SELECT h.station_code, h.observed_at, h.temperature, 'spike'
FROM hours h
JOIN hours a ON a.station_code = h.station_code AND a.observed_at = h.observed_at - INTERVAL 1 HOUR
JOIN hours b ON b.station_code = h.station_code AND b.observed_at = h.observed_at + INTERVAL 1 HOUR
WHERE h.exact > greatest(a.exact, b.exact) + 7 OR h.exact < least(a.exact, b.exact) - 7
