WITH daily AS (
    SELECT station_code, date, month, avg(temperature) AS value
    FROM ${dated_observations}
    GROUP BY ALL
)
SELECT
    station_code,
    count(*) AS days,
    min(date) AS first_date,
    max(date) AS last_date,
    if(days > 1, round(regr_slope(anomaly, date - DATE '1970-01-01') * 3652.5, 9), NULL)
        AS trend_per_decade
FROM (SELECT *, value - avg(value) OVER (PARTITION BY station_code, month) AS anomaly FROM daily)
GROUP BY station_code
