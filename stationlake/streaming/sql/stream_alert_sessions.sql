WITH alerts AS (
    SELECT *, observed_at - lag(observed_at) OVER in_time > INTERVAL 3 HOURS AS starts_anew
    FROM ${timed_observations} JOIN dim_alert USING (alert_key)
    WHERE alert_type <> 'normal'
    WINDOW in_time AS (PARTITION BY region, state, alert_type ORDER BY observed_at)
), chained AS (
    SELECT *, count(*) FILTER (starts_anew) OVER in_time AS incident
    FROM alerts
    WINDOW in_time AS (PARTITION BY region, state, alert_type ORDER BY observed_at)
)
SELECT
    region, state, alert_type,
    min(observed_at) AS first_hour,
    max(observed_at) AS last_hour,
    count(*) AS observations,
    max(temperature) AS max_temp
FROM chained
GROUP BY region, state, alert_type, incident
