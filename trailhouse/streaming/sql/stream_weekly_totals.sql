SELECT athlete_id,
       if(year(start_date_time) BETWEEN 2023 AND 2026, yearweek(start_date_time), 0)::INT AS week_key,
       coalesce(sport_category, 'Others') AS sport_category, count(*) AS activities,
       sum((distance_m / 1000)::VARCHAR::DECIMAL(28, 2))::DOUBLE AS distance_km,
       sum((moving_time_s / 60)::VARCHAR::DECIMAL(28, 2))::DOUBLE AS moving_time_min
FROM latest_records LEFT JOIN sport_categories USING (sport_type)
GROUP BY 1, 2, 3
