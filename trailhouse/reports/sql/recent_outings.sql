SELECT a.athlete_id, sport_category, (row_number() OVER latest_first)::INT AS rank_no,
       activity_id, start_date_time, activity_name, a.km::DOUBLE AS distance_km,
       coalesce(name, '(unknown)') AS gear_name
FROM categorized a LEFT JOIN latest_gears USING (gear_id)
WHERE activity_date <= DATE '2026-02-28'
WINDOW latest_first AS (PARTITION BY a.athlete_id, sport_category ORDER BY start_date_time DESC, activity_id DESC)
QUALIFY rank_no <= 5
