WITH places AS (
    SELECT DISTINCT station_code, region, state, latitude, longitude FROM ${clean_readings}
), spelled AS (
    SELECT
        *,
        [
            CASE
                WHEN x = 0 THEN '0.0'
                WHEN abs(x) >= 0.001 AND abs(x) < 1e7 THEN x::VARCHAR
                ELSE regexp_replace(printf('%.14e', x), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')
            END
            FOR x IN [latitude, longitude]
        ] AS position
    FROM places
)
SELECT
    sha256(concat_ws('||', station_code, state, region, position[1], position[2])) AS location_key,
    * EXCLUDE position
FROM spelled
