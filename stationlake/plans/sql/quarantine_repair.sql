WITH loaded AS ${ingest_bronze}, homes AS (
    SELECT trim(station_code, ' ') AS code, min(region) AS home
    FROM loaded
    WHERE code <> ''
    GROUP BY code, lower(region)
    QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY code)
), mended AS (
    SELECT
        r.* EXCLUDE error_reason REPLACE (
            coalesce(nullif(region, ''), home) AS region,
            CASE
                WHEN regexp_full_match(data, '\d\d?/\d\d?/\d{4}')
                    THEN try_strptime(data, '%d/%m/%Y')
                WHEN regexp_full_match(data, '\d{4}[-/]\d\d?[-/]\d\d?(T[0:]*)?')
                    THEN try_strptime(replace(split_part(data, 'T', 1), '/', '-'), '%Y-%m-%d')
            END::DATE AS parsed_date
        )
    FROM ${rejected_records} r
    LEFT JOIN homes ON code = trim(station_code, ' ')
)
SELECT * FROM loaded
UNION ALL
SELECT * REPLACE (parsed_date::VARCHAR AS data)
FROM mended
WHERE year(parsed_date) > 0 AND region IS NOT NULL
