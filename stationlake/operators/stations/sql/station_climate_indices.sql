WITH days AS ${station_daily_summary}, spans AS (
    SELECT station_code, date + ahead::INT AS date, sum(total_rainfall) AS five_day_rain
    FROM days, range(5) steps(ahead)
    GROUP BY 1, 2
    HAVING count(total_rainfall) = 5
)
SELECT
    station_code,
    year(date)::INT AS year,
    count(*) AS days,
    count(*) FILTER (hours < 18) AS incomplete_days,
    count(*) FILTER (min_temp < 0) AS frost_days,
    count(*) FILTER (max_temp > 25) AS summer_days,
    count(*) FILTER (min_temp > 20) AS tropical_nights,
    avg(max_temp - min_temp) AS avg_daily_range,
    sum(greatest(18 - avg_temp, 0)) AS heating_degree_days,
    sum(greatest(avg_temp - 18, 0)) AS cooling_degree_days,
    count(*) FILTER (round(total_rainfall, 9) >= 1) AS wet_days,
    count(*) FILTER (round(total_rainfall, 9) >= 10) AS heavy_rain_days,
    max(total_rainfall) AS max_rain_1_day,
    max(five_day_rain) AS max_rain_5_days
FROM days LEFT JOIN spans USING (station_code, date)
GROUP BY ALL
