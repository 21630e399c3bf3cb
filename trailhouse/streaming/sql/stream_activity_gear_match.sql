SELECT m.athlete_id, snapshot_at, gear_id, activities, r.athlete_id IS NOT NULL AS matched, km::DOUBLE AS odometer_km
FROM (
    SELECT athlete_id, snapshot_at, gear_id, count(DISTINCT id) AS activities
    FROM activity_snapshots WHERE gear_id <> '' GROUP BY ALL
) m
LEFT JOIN gear_readings r USING (snapshot_at, gear_id)
