SELECT file_id, element_no, field AS field_name, value_type AS json_type
FROM file_values
WHERE kind = 'activity' AND value_type <> 'null' AND CASE
    WHEN field = 'id' THEN as_long IS NULL
    WHEN field IN ('moving_time', 'elapsed_time', 'workout_type') THEN as_int IS NULL
    WHEN field IN ('distance', 'total_elevation_gain', 'average_speed', 'average_heartrate', 'max_heartrate',
                   'average_watts') THEN as_double IS NULL
    WHEN field = 'commute' THEN as_flag IS NULL
    WHEN field = 'start_date_local' THEN as_time IS NULL
END
UNION ALL
SELECT file_id, element_no, 'id', 'null' FROM file_objects WHERE kind = 'activity' AND (item ->> '$.id') IS NULL
