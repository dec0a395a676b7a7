SELECT *, false AS is_new FROM dim_location
UNION ALL
SELECT *, true
FROM ${silver_dim_location} c
ANTI JOIN dim_location k
    ON (c.station_code, c.region, c.state, c.latitude, c.longitude)
    IS NOT DISTINCT FROM (k.station_code, k.region, k.state, k.latitude, k.longitude)
