WITH hourly AS (
    SELECT
        station_code, date, observed_at,
        avg(temperature) AS mean_temp,
        avg(humidity) AS mean_humidity,
        min(temperature) AS low,
        max(temperature) AS high,
        max(rainfall_hourly) AS rain,
        max(wind_gust) FILTER (wind_gust >= 0) AS gust
    FROM ${timed_observations}
    GROUP BY ALL
)
SELECT
    station_code, date,
    count(*) AS hours,
    avg(mean_temp) AS avg_temp,
    min(low) AS min_temp,
    max(high) AS max_temp,
    avg(mean_humidity) AS avg_humidity,
    sum(rain) AS total_rainfall,
    max(gust) AS max_gust
FROM hourly
GROUP BY ALL
