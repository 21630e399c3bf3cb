SELECT coalesce(brand_name, '(unknown)') AS brand, count(DISTINCT g.gear_id) AS gears_count,
       count(DISTINCT g.gear_id) FILTER (retired) AS retired_gears, count(activity_id) AS activities,
       count(DISTINCT g.gear_id) FILTER (activity_id IS NOT NULL) AS gears_used, sum(a.km)::DOUBLE AS distance_km
FROM latest_gears g FULL JOIN (FROM activity_figures WHERE year(start_date_time) = 2025) a ON a.gear_id = g.gear_id
GROUP BY ALL
