SELECT month_key, sport_category,
       (row_number() OVER (PARTITION BY month_key, sport_category ORDER BY total DESC, athlete_id))::INT AS rank_no,
       athlete_id, activities, total::DOUBLE AS distance_km,
       count(*) OVER (PARTITION BY month_key, sport_category) AS competitors
FROM (
    SELECT snapshot_month_key AS month_key, sport_category, athlete_id, count(*) AS activities, sum(km) AS total
    FROM categorized WHERE calendar_date IS NOT NULL GROUP BY ALL HAVING total > 0
)
QUALIFY rank_no <= 10
