WITH added AS (
    SELECT
        if(located, r.region, NULL) AS region,
        if(located, r.state, NULL) AS state,
        month(date)::INT AS month,
        year(date)::INT AS year,
        temperature,
        rainfall_hourly
    FROM (
        SELECT *, state IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS located
        FROM ${clean_readings}
    ) r
), readings AS (
    SELECT region, state, month, year, temperature, rainfall_hourly
    FROM fact_hourly_observation
    LEFT JOIN dim_date_time USING (date_time_key)
    LEFT JOIN dim_location USING (location_key)
    UNION ALL
    SELECT * FROM added
)
SELECT c.*, a.year IS NOT NULL AS has_new_rows
FROM ${monthly_climate_of_readings} c
LEFT JOIN (SELECT DISTINCT region, state, month, year FROM added) a
    ON (c.region, c.state, c.month, c.year)
    IS NOT DISTINCT FROM (a.region, a.state, a.month, a.year)
