SELECT snapshot_month_key AS month_key, strftime(calendar_date, '%b %y') AS month_year,
       coalesce(brand_name, '(unknown)') AS brand, count(*) AS activities, sum(a.km)::DOUBLE AS distance_km,
       sum(mins)::DOUBLE AS moving_time_min, sum(gain) AS elevation_gain_m
FROM activity_figures a LEFT JOIN latest_gears USING (gear_id)
WHERE year(calendar_date) = 2026
GROUP BY ALL
