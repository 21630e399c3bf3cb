WITH positive AS (
    SELECT *, first(snapshot_at) OVER latest_first AS last_at, first(retired) OVER latest_first AS last_retired,
           (epoch_us(snapshot_at) - epoch_us(last_at)) / 86400e6 AS age
    FROM gear_readings WHERE distance > 0
    WINDOW latest_first AS (PARTITION BY gear_id ORDER BY snapshot_at DESC)
)
SELECT gear_id, last_at, count(*) AS readings, regr_slope(distance / 1000, age)::DECIMAL(28, 4)::DOUBLE AS km_per_day,
       regr_intercept(distance / 1000, age) AS fitted_km,
       fitted_km + 30 * regr_slope(distance / 1000, age) AS forecast_km
FROM positive
WHERE age >= -90 AND last_retired IS NOT TRUE
GROUP BY gear_id, last_at
HAVING readings >= 5
