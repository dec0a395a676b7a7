WITH daily AS (
    SELECT station_code, date, max(temperature) AS high FROM ${dated_observations} GROUP BY ALL
), thresholds AS (
    SELECT station_code, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold
    FROM daily
    GROUP BY station_code
)
SELECT
    station_code,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS days,
    threshold,
    max(high) AS peak_temp
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY date) AS nth
    FROM daily JOIN thresholds USING (station_code)
    WHERE high >= threshold
)
GROUP BY station_code, threshold, date - nth::INT
