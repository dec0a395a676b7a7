SELECT
    *,
    avg(avg_temp) OVER all_years AS normal_temp,
    count(*) OVER all_years AS normal_years,
    round(avg_temp - normal_temp, 9) AS anomaly,
    CASE WHEN lag(year) OVER (all_years ORDER BY year) = year - 1
        THEN round(avg_temp - lag(avg_temp) OVER (all_years ORDER BY year), 9)
    END AS change_from_last_year
FROM (
    SELECT region, state, year, month, avg(temperature) AS avg_temp
    FROM ${dated_observations}
    GROUP BY ALL
)
WINDOW all_years AS (PARTITION BY region, state, month)
