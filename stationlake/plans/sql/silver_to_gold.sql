SELECT table_name, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'fact_weather_aggregate', count(*), sum(avg_temp)
    FROM ${gold_weather_aggregate}
    UNION ALL
    SELECT 'fact_precipitation_analysis', count(*), sum(total_rainfall)
    FROM ${gold_precipitation}
    UNION ALL
    SELECT 'fact_weather_monthly', count(*), sum(drought_level)
    FROM ${gold_weather_monthly}
    UNION ALL
    SELECT 'fact_extreme_events', count(*), sum(duration)
    FROM ${gold_extreme_events}
    UNION ALL
    SELECT 'fact_monthly_climate_snapshot', count(*), sum(rainy_days_count)
    FROM ${gold_monthly_climate}
    UNION ALL
    SELECT 'fact_regional_risk_daily_snapshot', count(*), sum(risk_index_score)
    FROM ${gold_regional_risk}
    UNION ALL
    SELECT 'fact_extreme_event_yearly_snapshot', count(*), sum(avg_severity)
    FROM ${gold_extreme_yearly}
) totals(table_name, row_count, total)
