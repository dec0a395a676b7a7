WITH counts AS (
    SELECT station_code, date, latitude, longitude, count(*) AS n
    FROM ${dated_observations}
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
), daily AS (
    SELECT DISTINCT ON (station_code, date) * FROM counts ORDER BY n DESC, latitude, longitude
), stays AS (
    SELECT station_code, latitude, longitude, min(date) AS valid_from, count(*) AS observed_days
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY station_code ORDER BY date)
            - row_number() OVER (PARTITION BY station_code, latitude, longitude ORDER BY date)
            AS stay
        FROM daily
    )
    GROUP BY station_code, latitude, longitude, stay
)
SELECT
    station_code,
    (row_number() OVER in_time)::INT AS version,
    latitude, longitude, valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    observed_days
FROM stays
WINDOW in_time AS (PARTITION BY station_code ORDER BY valid_from)
