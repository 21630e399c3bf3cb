WITH types AS (
    SELECT coalesce(sport_type, '(none)') AS sport_type, count(*) AS activities, count(DISTINCT athlete_id) AS athletes
    FROM staged_activities GROUP BY 1
)
SELECT t.sport_type, coalesce(c.sport_category, 'Others') AS sport_category, activities, athletes,
       activities / sum(activities) OVER () AS share,
       (SELECT min(n.sport_category) FROM sport_categories n
        WHERE c.sport_type IS NULL
          AND lower(trim(n.sport_type, ' ')) = lower(trim(t.sport_type, ' '))) AS suggested_category
FROM types t LEFT JOIN sport_categories c ON c.sport_type = t.sport_type
