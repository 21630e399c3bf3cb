WITH speeds AS (
    SELECT activity_id, athlete_id, sport_type, distance_m / moving_time_s AS speed_ms
    FROM staged_activities WHERE distance_m > 0 AND moving_time_s > 0
), medians AS (
    SELECT sport_type, list(speed_ms ORDER BY speed_ms)[(count(*) + 1) // 2] AS median_speed_ms
    FROM speeds GROUP BY sport_type HAVING count(*) >= 10
)
SELECT *, speed_ms / median_speed_ms AS times_median
FROM speeds JOIN medians USING (sport_type)
WHERE speed_ms > 3 * median_speed_ms
