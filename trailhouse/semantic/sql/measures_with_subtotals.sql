WITH labelled AS (
    SELECT *, coalesce(year(calendar_date)::VARCHAR, '(unknown)') AS y, coalesce(sport_type, '(none)') AS t,
           unnest([0, 1, 2, 3]) AS depth
    FROM categorized
)
SELECT depth, CASE WHEN depth >= 1 THEN y ELSE '(all)' END AS year,
       CASE WHEN depth >= 2 THEN sport_category ELSE '(all)' END AS sport_category,
       CASE WHEN depth >= 3 THEN t ELSE '(all)' END AS sport_type,
       count(*) AS activities, count(DISTINCT athlete_id) AS athletes, sum(km)::DOUBLE AS distance_km,
       avg(km) AS avg_distance_km, avg(avg_heart_rate) AS avg_heart_rate,
       CASE WHEN sum(mins) <> 0 THEN sum(km)::DOUBLE / (sum(mins)::DOUBLE / 60) ELSE 0 END AS speed_kmh
FROM labelled
GROUP BY 1, 2, 3, 4
