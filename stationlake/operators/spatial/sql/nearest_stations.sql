-- By brute force over all pairs, which only a small network allows.
WITH positions AS ${station_positions}, pairs AS (
    SELECT
        a.station_code,
        b.station_code AS neighbor_code,
        2 * 6371 * asin(least(1, sqrt(
            sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
        ))) AS distance_km
    FROM positions a JOIN positions b ON a.station_code <> b.station_code
)
SELECT
    station_code,
    (row_number() OVER by_distance)::INT AS neighbor_rank,
    neighbor_code,
    distance_km
FROM pairs
WINDOW by_distance AS (PARTITION BY station_code ORDER BY round(distance_km, 9), neighbor_code)
QUALIFY neighbor_rank <= 5
