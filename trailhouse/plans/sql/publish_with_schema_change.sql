SELECT activity_id, sport_category, km::DOUBLE AS distance_km FROM categorized
