-- The monthly climate of the rows of `readings`, rounded in whole-number arithmetic on billionths.
WITH totals AS (
    SELECT
        region, state, month, year,
        sum((temperature * 1e9)::HUGEINT) AS temp_sum,
        count(*) AS n,
        round(sum(rainfall_hourly::DECIMAL(38, 9)), 1)::DOUBLE AS total_rainfall_monthly,
        count(*) FILTER (rainfall_hourly > 0) AS rainy_days_count
    FROM readings
    GROUP BY ALL
), means AS (
    SELECT
        *,
        sign(temp_sum) * ((abs(temp_sum) // n + 50000000) // 100000000) AS tenths,
        sum(n) OVER () AS all_n,
        tenths * 100000000 * all_n - sum(temp_sum) OVER () AS excess
    FROM totals
)
SELECT
    region, state, month, year,
    tenths / 10 AS avg_temp_monthly,
    total_rainfall_monthly,
    rainy_days_count,
    sign(excess) * ((abs(excess) // all_n + 500000) // 1000000) / 1000 AS temp_anomaly
FROM means
