WITH sides AS (
    SELECT false AS is_after, activity_id, start_date_time, NULL AS distance_m FROM staged_activities
    UNION ALL
    SELECT true, activity_id, start_date_time, distance_m FROM merged_activities
)
SELECT coalesce(strftime(s.start_date_time, '%Y%m')::INT, 0) AS month_key,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       count(DISTINCT c.activity_id) AS changed_activities, count(c.activity_id) > 0 AS rewritten,
       sum((s.distance_m / 1000)::VARCHAR::DECIMAL(28, 2))::DOUBLE AS distance_km
FROM sides s LEFT JOIN changed_records c ON c.activity_id = s.activity_id
GROUP BY 1
