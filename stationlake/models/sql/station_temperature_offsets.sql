WITH RECURSIVE sweeps AS (
    SELECT
        0 AS sweep, region, station_code, date, avg(temperature) AS value, 0::DOUBLE AS own_warmth
    FROM ${dated_observations}
    GROUP BY region, station_code, date
    UNION ALL
    SELECT
        sweep + 1, region, station_code, date, value,
        avg(value - level) OVER (PARTITION BY region, station_code)
    FROM (
        SELECT *, avg(value - own_warmth) OVER (PARTITION BY region, date) AS level
        FROM sweeps
        WHERE sweep < 10
    )
)
SELECT
    region, station_code,
    count(*) AS days,
    avg(value) AS mean_temp,
    round(any_value(own_warmth), 9) AS temp_offset
FROM sweeps
WHERE sweep = 10
GROUP BY ALL
