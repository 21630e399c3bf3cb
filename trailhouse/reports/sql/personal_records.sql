WITH attempts AS (
    SELECT *, unnest(['distance_m', 'elevation_gain_m']) AS measure_name,
           unnest([distance_m, elevation_gain_m]) AS value
    FROM categorized WHERE start_date_time IS NOT NULL
), records AS (
    SELECT * FROM attempts WHERE value > 0
    QUALIFY value > coalesce(max(value) OVER (
        PARTITION BY athlete_id, sport_category, measure_name ORDER BY start_date_time, activity_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT activity_id, measure_name, athlete_id, sport_category, start_date_time, value,
       lag(value) OVER in_order AS previous_value, lead(value) OVER in_order IS NULL AS still_stands
FROM records
WINDOW in_order AS (PARTITION BY athlete_id, sport_category, measure_name ORDER BY start_date_time, activity_id)
