SELECT
    region, state, year, month,
    count(*) AS hours,
    sum(p.total_rainfall) AS total_rainfall,
    avg(p.total_rainfall) AS avg_rainfall,
    avg(drought_index) AS drought_level,
    count(*) FILTER (flood_risk > 0) AS flood_hours
FROM ${gold_precipitation} p
LEFT JOIN dim_date_time USING (date_time_key)
GROUP BY ALL
