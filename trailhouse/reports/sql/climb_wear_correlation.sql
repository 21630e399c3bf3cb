WITH lives AS (
    SELECT CASE gear_id[1] WHEN 'g' THEN 'shoes' ELSE 'bikes' END AS gear_kind, distance,
           sum(elevation_gain_m) / sum(moving_time_s) AS climb, sum(elevation_gain_m) / sum(distance_m) AS steepness
    FROM latest_gears JOIN staged_activities USING (gear_id)
    WHERE retired AND distance > 0 AND gear_id[1] IN ('g', 'b')
      AND distance_m > 0 AND moving_time_s > 0 AND elevation_gain_m IS NOT NULL
    GROUP BY gear_id, distance
)
SELECT gear_kind, count(*) AS gears, avg(distance) / 1000 AS avg_life_km,
       CASE WHEN gears >= 3 THEN nullif(corr(climb, distance), 'NaN') END AS vam_correlation,
       CASE WHEN gears >= 3 THEN nullif(corr(steepness, distance), 'NaN') END AS steepness_correlation
FROM lives
GROUP BY gear_kind
