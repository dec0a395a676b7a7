SELECT
    sha256(concat_ws('||', temp_category, humidity_category, wind_level)) AS condition_key,
    temp_category, humidity_category, wind_level,
    sha256(concat_ws('||', alert_type, severity)) AS alert_key,
    alert_type, severity,
    count(*) AS readings
FROM ${clean_readings}
GROUP BY ALL
