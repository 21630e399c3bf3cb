SELECT athlete_id, coalesce(strftime(calendar_date, '%Y%m')::INT, 0) AS month_key, count(*) AS rides,
       sum(km)::DOUBLE AS distance_km, sum(mins)::DOUBLE AS moving_time_min, sum(gain) AS elevation_gain_m,
       CASE WHEN sum(mins) <> 0 THEN sum(km)::DOUBLE / (sum(mins)::DOUBLE / 60) ELSE 0 END AS speed_kmh
FROM categorized
WHERE sport_category = 'Cycling' AND sport_type <> 'VirtualRide'
GROUP BY ALL
