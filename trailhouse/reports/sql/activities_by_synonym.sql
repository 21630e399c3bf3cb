SELECT activity_id, athlete_id, activity_date, activity_name, sport_type, sport_category, km::DOUBLE AS distance_km
FROM categorized JOIN sport_terms USING (sport_category)
WHERE term = 'bécane'
