WITH asked AS (SELECT *, lower(trim(coalesce(term, ''), ' ')) AS word FROM coach_requests)
SELECT request_id, r.athlete_id, CASE WHEN word = '' THEN 'All' ELSE t.sport_category END AS sport_category,
       count(activity_id) AS activities, sum(km)::DOUBLE AS distance_km, sum(mins)::DOUBLE AS moving_time_min
FROM asked r
LEFT JOIN sport_terms t ON t.term = word
LEFT JOIN categorized a
    ON a.athlete_id = r.athlete_id
   AND (word = '' OR a.sport_category = t.sport_category)
   AND (from_date IS NULL OR activity_date >= from_date)
   AND (to_date IS NULL OR activity_date <= to_date)
   AND (real_only IS NOT TRUE OR sport_type IS DISTINCT FROM 'VirtualRide')
GROUP BY 1, 2, 3
