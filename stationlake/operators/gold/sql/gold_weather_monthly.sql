SELECT
    date_time_key, month, year, region, state,
    total_rainfall AS avg_rainfall,
    drought_index AS drought_level
FROM ${gold_precipitation}
LEFT JOIN dim_date_time USING (date_time_key)
