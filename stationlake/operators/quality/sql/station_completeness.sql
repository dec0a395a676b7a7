WITH reported AS (
    SELECT
        station_code,
        date_trunc('month', observed_at)::TIMESTAMP AS start,
        count(*) AS seen,
        count(DISTINCT observed_at) AS times
    FROM ${timed_observations}
    GROUP BY ALL
), calendar AS (
    SELECT station_code, unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
    FROM reported
    GROUP BY station_code
)
SELECT
    station_code,
    year(start)::INT AS year,
    month(start)::INT AS month,
    (24 * day(last_day(start)))::INT AS expected_hours,
    coalesce(seen, 0) AS observations,
    coalesce(times, 0) AS reported_hours,
    reported_hours / expected_hours AS completeness
FROM calendar LEFT JOIN reported USING (station_code, start)
