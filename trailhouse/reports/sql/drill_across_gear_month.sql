WITH logged AS (
    SELECT gear_id, snapshot_month_key AS month_key, count(*) AS activities, sum(km) AS km
    FROM activity_figures WHERE start_date_time IS NOT NULL AND gear_id <> '' GROUP BY ALL
), odometers AS (
    SELECT *, km - lag(km) OVER (PARTITION BY gear_id ORDER BY month_key) AS wear
    FROM (
        SELECT gear_id, strftime(snapshot_at, '%Y%m')::INT AS month_key, last(km ORDER BY snapshot_at) AS km
        FROM gear_readings WHERE km IS NOT NULL GROUP BY 1, 2
    )
)
SELECT gear_id, month_key, coalesce(activities, 0) AS activities, logged.km::DOUBLE AS logged_km,
       odometers.km::DOUBLE AS odometer_km, wear::DOUBLE AS wear_km
FROM logged FULL JOIN odometers USING (gear_id, month_key)
