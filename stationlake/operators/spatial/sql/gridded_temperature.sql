-- Every station is held against all grid points of the parallels around it.
WITH grid AS (
    SELECT grid_lat::INT AS grid_lat, unnest(range(-180, 180))::INT AS grid_lon
    FROM range(-89, 90) parallels(grid_lat)
), near AS (
    SELECT
        station_code, grid_lat, grid_lon,
        2 * 6371 * asin(least(1, sqrt(
            sin((radians(grid_lat) - lat) / 2) ** 2
            + cos(lat) * cos(radians(grid_lat)) * sin((radians(grid_lon) - lon) / 2) ** 2
        ))) AS distance_km,
        1 / greatest(distance_km, 1) ** 2 AS weight
    FROM ${station_positions} JOIN grid ON grid_lat BETWEEN degrees(lat) - 2 AND degrees(lat) + 2
    WHERE distance_km <= 150
), days AS (
    SELECT station_code, date, avg(temperature) AS value FROM ${dated_observations} GROUP BY ALL
)
SELECT
    date, grid_lat, grid_lon,
    count(*) AS stations,
    sum(value * weight) / sum(weight) AS temperature
FROM days JOIN near USING (station_code)
GROUP BY ALL
