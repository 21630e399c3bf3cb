SELECT coalesce(brand_name, '(unknown)') AS brand,
       (year(calendar_date) * 10 + quarter(calendar_date))::INT AS quarter_key,
       'Q' || quarter(calendar_date) || strftime(calendar_date, ' %y') AS quarter_year, count(*) AS activities,
       sum(a.km)::DOUBLE AS distance_km, avg(avg_heart_rate) AS avg_heart_rate,
       CASE WHEN sum(mins) <> 0 THEN sum(a.km)::DOUBLE / (sum(mins)::DOUBLE / 60) ELSE 0 END AS speed_kmh
FROM activity_figures a JOIN latest_gears USING (gear_id)
WHERE NOT retired AND isodow(calendar_date) >= 6 AND snapshot_type = 'Historical'
GROUP BY ALL
