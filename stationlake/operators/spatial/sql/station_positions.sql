-- The mean of each station's real coordinates, in radians.
SELECT
    station_code,
    radians(avg(latitude::DECIMAL(18, 12))) AS lat,
    radians(avg(longitude::DECIMAL(18, 12))) AS lon
FROM dim_location
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY station_code
