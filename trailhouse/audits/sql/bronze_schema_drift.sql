SELECT field AS field_name, value_type AS json_type,
       field IN ('id', 'external_id', 'start_date_local', 'timezone', 'name', 'sport_type', 'distance', 'moving_time',
                 'elapsed_time', 'total_elevation_gain', 'average_speed', 'average_heartrate', 'max_heartrate',
                 'average_watts', 'commute', 'gear_id', 'device_name', 'workout_type') AS declared,
       count(*) AS elements, count(DISTINCT file_id) AS files, min(snapshot_at) AS first_seen_at,
       max(snapshot_at) AS last_seen_at
FROM file_values
WHERE kind = 'activity'
GROUP BY field, value_type
