SELECT
    ['state', 'region', NULL, 'all'][grouping(region, state) + 1] AS place_level,
    ['season', 'year', NULL, 'all'][grouping(year, season) + 1] AS time_level,
    region, state, year, season,
    count(*) AS readings,
    count(DISTINCT station_code) AS stations,
    avg(temperature) AS avg_temp,
    min(temperature) AS min_temp,
    max(temperature) AS max_temp,
    sum(rainfall_hourly) AS total_rainfall
FROM fact_hourly_observation
LEFT JOIN dim_date_time USING (date_time_key)
LEFT JOIN dim_location USING (location_key)
GROUP BY ROLLUP (region, state), ROLLUP (year, season)
HAVING readings > 0
