SELECT DISTINCT
    sha256(date::VARCHAR || '||' || hour) AS date_time_key,
    date,
    hour,
    day(date)::INT AS day,
    month(date)::INT AS month,
    year(date)::INT AS year,
    CASE
        WHEN month(date) IN (12, 1, 2) THEN 'Winter'
        WHEN month(date) IN (3, 4, 5) THEN 'Spring'
        WHEN month(date) IN (6, 7, 8) THEN 'Summer'
        ELSE 'Autumn'
    END AS season
FROM ${clean_readings}
