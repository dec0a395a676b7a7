WITH hours AS (
    SELECT station_code, observed_at, max(temperature)::DECIMAL(18, 9) AS exact
    FROM ${timed_observations}
    GROUP BY ALL
)
SELECT
    own.station_code,
    own.observed_at,
    own.exact::DOUBLE AS temperature,
    count(*)::INT AS neighbors,
    median(other.exact)::DOUBLE AS neighbor_median,
    (own.exact - median(other.exact))::DOUBLE AS deviation
FROM hours own
JOIN ${nearest_stations} near ON near.station_code = own.station_code
JOIN hours other ON other.station_code = near.neighbor_code AND other.observed_at = own.observed_at
GROUP BY own.station_code, own.observed_at, own.exact
HAVING neighbors >= 2 AND abs(deviation) > 8
