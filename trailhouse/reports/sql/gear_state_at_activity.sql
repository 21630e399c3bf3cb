SELECT activity_id, a.gear_id, snapshot_at, name AS gear_name, retired AS is_retired, km::DOUBLE AS odometer_km
FROM staged_activities a LEFT JOIN gear_readings r ON r.gear_id = a.gear_id AND r.snapshot_at <= a.start_date_time
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY snapshot_at DESC) = 1
