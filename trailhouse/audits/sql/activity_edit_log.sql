WITH versions AS (
    SELECT * FROM activity_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_at ORDER BY record_no DESC) = 1
), fields AS (
    SELECT id, snapshot_at, unnest(['name', 'sport_type', 'gear_id', 'start_date_local']) AS field_name,
           unnest([name, sport_type, gear_id, start_date_local]) AS new_text, NULL::DOUBLE AS new_number
    FROM versions
    UNION ALL
    SELECT id, snapshot_at, unnest(['distance', 'moving_time', 'total_elevation_gain', 'average_heartrate', 'commute']),
           NULL, unnest([distance, moving_time, total_elevation_gain, average_heartrate, commute::INT])
    FROM versions
)
SELECT id AS activity_id, snapshot_at AS changed_at, field_name, lag(new_text) OVER in_order AS old_text, new_text,
       lag(new_number) OVER in_order AS old_number, new_number
FROM fields
WINDOW in_order AS (PARTITION BY id, field_name ORDER BY snapshot_at)
QUALIFY row_number() OVER in_order > 1
    AND (old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number)
