WITH daily AS (
    SELECT station_code, date, bool_or(rainfall_hourly > 0) AS rainy
    FROM ${dated_observations}
    GROUP BY ALL
), spells AS (
    SELECT station_code, min(date) AS first_date, max(date) AS last_date, count(*) AS days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY date) AS nth
        FROM daily
        WHERE NOT rainy
    )
    GROUP BY station_code, date - nth::INT
)
SELECT spells.*, coalesce(daily.rainy, false) AS ended_by_rain
FROM spells
LEFT JOIN daily ON daily.station_code = spells.station_code AND daily.date = spells.last_date + 1
