SELECT athlete_id, sport_category, count(*) AS activities, sum(km)::DOUBLE AS distance_km,
       sum(mins)::DOUBLE AS moving_time_min, sum(gain) AS elevation_gain_m, avg(km) AS avg_distance_km,
       avg(mins) AS avg_moving_time_min, avg(gain) AS avg_elevation_gain_m, avg(vam) AS avg_vam_mh,
       avg(avg_heart_rate) AS avg_heart_rate, avg(max_heart_rate) AS avg_max_heart_rate, avg(avg_power) AS avg_power,
       CASE WHEN sum(km) <> 0 THEN sum(mins)::DOUBLE / sum(km)::DOUBLE ELSE 0 END AS pace_min_km,
       CASE WHEN sum(mins) <> 0 THEN sum(km)::DOUBLE / (sum(mins)::DOUBLE / 60) ELSE 0 END AS speed_kmh
FROM categorized
GROUP BY ALL
