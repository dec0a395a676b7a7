WITH climate AS (
    SELECT
        year, region, state,
        count(*) AS months,
        avg(avg_temp_monthly) AS avg_temp,
        sum(total_rainfall_monthly) AS total_rainfall
    FROM ${gold_monthly_climate}
    GROUP BY ALL
), risk AS (
    SELECT year, region, state, sum(risk_index_score) AS risk_score
    FROM ${gold_regional_risk}
    WHERE alert_type <> 'normal'
    GROUP BY ALL
)
SELECT
    c.*,
    coalesce(r.risk_score, 0) AS risk_score,
    coalesce(e.extreme_event_count, 0) AS extreme_event_count,
    e.avg_severity
FROM climate c
LEFT JOIN risk r ON (c.year, c.region, c.state) IS NOT DISTINCT FROM (r.year, r.region, r.state)
LEFT JOIN ${gold_extreme_yearly} e
    ON (c.year, c.region, c.state) IS NOT DISTINCT FROM (e.year, e.region, e.state)
