-- Standardized readings with their five labels.
SELECT
    *,
    CASE WHEN temperature < 10 THEN 'cold' WHEN temperature < 25 THEN 'normal' ELSE 'hot' END
        AS temp_category,
    CASE WHEN humidity < 40 THEN 'dry' WHEN humidity < 70 THEN 'normal' ELSE 'humid' END
        AS humidity_category,
    CASE WHEN wind_speed < 3 THEN 'low' WHEN wind_speed < 8 THEN 'medium' ELSE 'high' END
        AS wind_level,
    CASE
        WHEN temperature > 40 THEN 'heatwave'
        WHEN humidity > 90 THEN 'storm_risk'
        WHEN wind_speed > 15 THEN 'windstorm'
        ELSE 'normal'
    END AS alert_type,
    CASE alert_type WHEN 'normal' THEN 'low' WHEN 'windstorm' THEN 'medium' ELSE 'high' END
        AS severity
FROM ${standardize_readings}
