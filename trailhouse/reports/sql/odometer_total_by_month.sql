WITH monthly AS (
    SELECT athlete_id, gear_id, strftime(snapshot_at, '%Y%m')::INT AS month_key, last(km ORDER BY snapshot_at) AS km
    FROM gear_readings WHERE km IS NOT NULL GROUP BY 1, 2, 3
), carried AS (
    SELECT m.athlete_id, m.month_key, last(km ORDER BY r.month_key) AS km, max(r.month_key) = m.month_key AS was_read
    FROM (SELECT DISTINCT athlete_id, month_key FROM monthly) m
    JOIN monthly r ON r.athlete_id = m.athlete_id AND r.month_key <= m.month_key
    GROUP BY m.athlete_id, m.month_key, gear_id
)
SELECT athlete_id, month_key, count(*) FILTER (was_read) AS gears_read,
       (sum(km) FILTER (was_read))::DOUBLE AS odometer_km,
       count(*) AS gears_known, sum(km)::DOUBLE AS carried_odometer_km
FROM carried
GROUP BY 1, 2
