SELECT
    *,
    observations / sum(observations) OVER state_season AS share,
    (rank() OVER (state_season ORDER BY observations DESC))::INT AS frequency_rank
FROM (
    SELECT
        region, state, season, temp_category, humidity_category, wind_level,
        count(*) AS observations
    FROM ${dated_observations} JOIN dim_weather_condition USING (condition_key)
    GROUP BY ALL
)
WINDOW state_season AS (PARTITION BY region, state, season)
