WITH tallies AS (
    SELECT
        date_time_key, region, state,
        CASE WHEN wind_direction BETWEEN 0 AND 360 THEN wind_direction END AS dominant_direction,
        count(*) FILTER (wind_direction BETWEEN 0 AND 360) AS votes
    FROM fact_hourly_observation LEFT JOIN dim_location USING (location_key)
    GROUP BY ALL
)
SELECT *, (sum(votes) OVER state_hour)::BIGINT AS total_votes
FROM tallies
WINDOW state_hour AS (PARTITION BY date_time_key, region, state)
QUALIFY row_number() OVER (state_hour ORDER BY votes DESC, dominant_direction) = 1
