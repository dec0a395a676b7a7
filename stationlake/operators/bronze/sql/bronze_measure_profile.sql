WITH texts AS (
    SELECT
        lower(trim(region, ' ')) AS region,
        precipitacao AS rainfall_hourly, pressao AS pressure, pressao_max AS pressure_max,
        pressao_min AS pressure_min, radiacao AS solar_radiation, temperatura AS temperature,
        orvalho AS dew_point, temperatura_max AS temperature_max,
        temperatura_min AS temperature_min, orvalho_max AS dew_point_max,
        orvalho_min AS dew_point_min, umidade AS humidity, umidade_max AS humidity_max,
        umidade_min AS humidity_min, vento_direcao AS wind_direction, vento_rajada AS wind_gust,
        vento_velocidade AS wind_speed
    FROM bronze_readings
), cells AS (
    SELECT
        region,
        measure,
        coalesce(trim(text, ' '), '') = '' AS blank,
        try_cast(text AS DOUBLE) AS number
    FROM texts UNPIVOT INCLUDE NULLS (text FOR measure IN (COLUMNS(* EXCLUDE region)))
)
SELECT
    region,
    measure,
    count(*) FILTER (blank) AS blank_count,
    count(*) FILTER (NOT blank AND number IS NULL) AS malformed_count,
    count(*) FILTER (number = -9999) AS missing_code_count,
    count(nullif(number, -9999)) AS value_count,
    min(nullif(number, -9999)) AS min_value,
    max(nullif(number, -9999)) AS max_value,
    avg(nullif(number, -9999)) AS mean_value
FROM cells
GROUP BY ALL
