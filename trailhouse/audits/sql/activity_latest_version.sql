WITH identified AS (SELECT DISTINCT * FROM activity_snapshots WHERE id IS NOT NULL), forms AS (
    SELECT id, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (record_no, athlete_id, snapshot_at, landed_at) FROM identified)
    GROUP BY id
)
SELECT id AS activity_id, record_no, athlete_id, snapshot_at, name AS activity_name, sport_type, distance AS distance_m,
       gear_id, min(snapshot_at) OVER (PARTITION BY id) AS first_seen_at, count(*) OVER (PARTITION BY id) AS records,
       variants
FROM identified JOIN forms USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC, record_no DESC) = 1
