SELECT 202602 AS reporting_month, count(*) AS total_rows,
       count(*) FILTER (start_date_time >= TIMESTAMP '2026-02-01') AS current_rows,
       total_rows - current_rows AS historical_rows,
       count(*) FILTER (start_date_time IS NULL) AS undated_rows,
       count(*) FILTER (coalesce(moving_time_s, 0) <= 0) AS no_time_rows,
       count(*) FILTER (coalesce(gear_id, '') = '') AS no_gear_rows,
       count(*) FILTER (sport_category IS NULL) AS other_sport_rows
FROM staged_activities LEFT JOIN sport_categories USING (sport_type)
