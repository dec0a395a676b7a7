SELECT
    fact_key,
    measure,
    count(DISTINCT source_file) AS files,
    min(value) AS min_value,
    max(value) AS max_value,
    bool_or(value IS NULL) AS has_null
FROM (
    SELECT * EXCLUDE (observation_id, date_time_key, location_key, condition_key, alert_key)
    FROM fact_hourly_observation
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (fact_key, source_file))))
GROUP BY ALL
HAVING files > 1 AND count(DISTINCT value) + has_null::INT > 1
