SELECT d::DATE AS date, coalesce(dayname(d), '(unknown)') AS day_name, count(activity_id) AS activities,
       sum(km)::DOUBLE AS distance_km, sum(mins)::DOUBLE AS moving_time_min, sum(gain) AS elevation_gain_m
FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS calendar (d)
FULL JOIN activity_figures ON activity_date = d::DATE
GROUP BY d
