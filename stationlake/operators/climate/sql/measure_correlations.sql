WITH numbered AS (
    SELECT
        row_number() OVER () AS id, region,
        dew_point, humidity, pressure, rainfall_hourly, solar_radiation, temperature, wind_speed
    FROM fact_hourly_observation JOIN dim_location USING (location_key)
), cells AS MATERIALIZED (
    SELECT *
    FROM numbered UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (id, region))))
), paired AS (
    SELECT
        a.region,
        a.measure AS measure_a,
        b.measure AS measure_b,
        if(a.x <> -9999 AND b.x <> -9999, a.x, NULL) AS a,
        if(a.x <> -9999 AND b.x <> -9999, b.x, NULL) AS b
    FROM cells a JOIN cells b ON a.id = b.id AND a.measure < b.measure
)
SELECT
    region, measure_a, measure_b,
    count(a) AS pairs,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(a, b), 9) END AS correlation
FROM paired
GROUP BY ALL
