SELECT
    year, region, state,
    count(*) AS extreme_event_count,
    sum(duration)::BIGINT AS total_event_duration,
    ((200 * sum(score) + count(*)) // (2 * count(*))) / 100 AS avg_severity
FROM (
    SELECT
        *,
        CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 ELSE 0 END AS score
    FROM ${gold_extreme_events}
)
LEFT JOIN dim_date_time USING (date_time_key)
GROUP BY ALL
