-- The rows of `records`, whose fields are in raw column order, named and validated.
WITH named AS (
    SELECT
        f[1] AS row_index, f[2] AS data, f[3] AS hora, f[4] AS precipitacao, f[5] AS pressao,
        f[6] AS pressao_max, f[7] AS pressao_min, f[8] AS radiacao, f[9] AS temperatura,
        f[10] AS orvalho, f[11] AS temperatura_max, f[12] AS temperatura_min, f[13] AS orvalho_max,
        f[14] AS orvalho_min, f[15] AS umidade, f[16] AS umidade_max, f[17] AS umidade_min,
        f[18] AS vento_direcao, f[19] AS vento_rajada, f[20] AS vento_velocidade, f[21] AS region,
        f[22] AS state, f[23] AS station, f[24] AS station_code, f[25] AS latitude,
        f[26] AS longitude, f[27] AS height, source_file
    FROM (SELECT source_file, [nullif(field, '') FOR field IN fields] AS f FROM records)
), tidied AS (
    SELECT * REPLACE (
        trim(regexp_replace(data, '[\t\r\n]', '', 'g'), ' ') AS data, trim(region, ' ') AS region
    )
    FROM named
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(data, '\d{4}-\d\d-\d\d') AND data >= '0001'
            THEN try_cast(data AS DATE)
    END AS parsed_date,
    parsed_date IS NOT NULL AND coalesce(region, '') <> '' AS is_valid
FROM tidied
