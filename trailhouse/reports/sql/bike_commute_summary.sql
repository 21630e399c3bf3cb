SELECT athlete_id, year(calendar_date)::INT AS year, count(*) AS rides, count(*) FILTER (is_commute) AS commutes,
       commutes / rides AS commute_share, count(DISTINCT calendar_date) FILTER (is_commute) AS commute_days,
       count(*) FILTER (is_commute AND sport_type = 'EBikeRide') AS ebike_commutes,
       (sum(km) FILTER (is_commute))::DOUBLE AS commute_km, (sum(mins) FILTER (is_commute))::DOUBLE AS commute_min
FROM categorized
WHERE calendar_date IS NOT NULL AND sport_category = 'Cycling' AND sport_type <> 'VirtualRide'
GROUP BY 1, 2
