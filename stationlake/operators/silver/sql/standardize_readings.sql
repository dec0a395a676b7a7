SELECT
    trim(row_index, ' ') AS observation_id,
    parsed_date AS date,
    trim(hora, ' ') AS hour,
    try_cast(precipitacao AS DOUBLE) AS rainfall_hourly,
    try_cast(pressao AS DOUBLE) AS pressure,
    try_cast(pressao_max AS DOUBLE) AS pressure_max,
    try_cast(pressao_min AS DOUBLE) AS pressure_min,
    try_cast(radiacao AS DOUBLE) AS solar_radiation,
    try_cast(temperatura AS DOUBLE) AS temperature,
    try_cast(orvalho AS DOUBLE) AS dew_point,
    try_cast(temperatura_max AS DOUBLE) AS temperature_max,
    try_cast(temperatura_min AS DOUBLE) AS temperature_min,
    try_cast(orvalho_max AS DOUBLE) AS dew_point_max,
    try_cast(orvalho_min AS DOUBLE) AS dew_point_min,
    try_cast(umidade AS DOUBLE) AS humidity,
    try_cast(umidade_max AS DOUBLE) AS humidity_max,
    try_cast(umidade_min AS DOUBLE) AS humidity_min,
    try_cast(vento_direcao AS DOUBLE) AS wind_direction,
    try_cast(vento_rajada AS DOUBLE) AS wind_gust,
    try_cast(vento_velocidade AS DOUBLE) AS wind_speed,
    lower(trim(region, ' ')) AS region,
    lower(trim(state, ' ')) AS state,
    lower(trim(station, ' ')) AS station_name,
    trim(station_code, ' ') AS station_code,
    try_cast(latitude AS DOUBLE) AS latitude,
    try_cast(longitude AS DOUBLE) AS longitude,
    try_cast(height AS DOUBLE) AS elevation_m,
    trim(source_file, ' ') AS source_file
FROM bronze_readings
