SELECT
    region, state, season,
    hour(observed_at)::INT AS hour_of_day,
    count(*) AS observations,
    quantile_cont(temperature, 0.1) AS temp_p10,
    quantile_cont(temperature, 0.5) AS temp_median,
    quantile_cont(temperature, 0.9) AS temp_p90,
    avg(humidity) AS avg_humidity,
    avg(solar_radiation) AS avg_radiation,
    avg((rainfall_hourly > 0)::INT) AS rain_share
FROM ${timed_observations}
GROUP BY ALL
