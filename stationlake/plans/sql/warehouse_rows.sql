-- How often each row stands in each table. The null entry keeps an empty table in the list.
SELECT layer, table_name, content, count(content) AS copies
FROM (
    SELECT 'silver', 'fact_hourly_observation', list(hash(t))
    FROM fact_hourly_observation t
    UNION ALL
    SELECT 'silver', 'dim_location', list(hash(t))
    FROM dim_location t
    UNION ALL
    SELECT 'silver', 'dim_date_time', list(hash(t))
    FROM dim_date_time t
    UNION ALL
    SELECT 'silver', 'dim_weather_condition', list(hash(t))
    FROM dim_weather_condition t
    UNION ALL
    SELECT 'silver', 'dim_alert', list(hash(t))
    FROM dim_alert t
    UNION ALL
    SELECT 'gold', 'fact_weather_aggregate', list(hash(t))
    FROM (SELECT * EXCLUDE dominant_direction FROM ${gold_weather_aggregate}) t
    UNION ALL
    SELECT 'gold', 'fact_precipitation_analysis', list(hash(t))
    FROM ${gold_precipitation} t
    UNION ALL
    SELECT 'gold', 'fact_weather_monthly', list(hash(t))
    FROM ${gold_weather_monthly} t
    UNION ALL
    SELECT 'gold', 'fact_extreme_events', list(hash(t))
    FROM ${gold_extreme_events} t
    UNION ALL
    SELECT 'gold', 'fact_monthly_climate_snapshot', list(hash(t))
    FROM ${gold_monthly_climate} t
    UNION ALL
    SELECT 'gold', 'fact_regional_risk_daily_snapshot', list(hash(t))
    FROM ${gold_regional_risk} t
    UNION ALL
    SELECT 'gold', 'fact_extreme_event_yearly_snapshot', list(hash(t))
    FROM ${gold_extreme_yearly} t
) tables(layer, table_name, contents), unnest(list_append(contents, NULL)) entries(content)
GROUP BY ALL
