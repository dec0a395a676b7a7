WITH petals AS (
    SELECT
        station_code,
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW']
            [floor((wind_direction + 22.5) / 45)::INT % 8 + 1]
            AS sector,
        CASE WHEN wind_speed < 3 THEN 'low' WHEN wind_speed < 8 THEN 'medium' ELSE 'high' END
            AS wind_level,
        count(*) AS observations,
        avg(wind_speed) AS avg_speed
    FROM fact_hourly_observation JOIN dim_location USING (location_key)
    WHERE wind_speed IS NOT NULL AND wind_direction BETWEEN 0 AND 360
    GROUP BY ALL
)
SELECT
    station_code, sector, wind_level, observations,
    observations / sum(observations) OVER (PARTITION BY station_code) AS share,
    avg_speed
FROM petals
