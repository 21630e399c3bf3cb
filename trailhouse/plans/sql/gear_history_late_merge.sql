WITH both_inputs AS (
    SELECT 'merged' AS history, * FROM gear_readings
    UNION ALL
    SELECT 'stored', * FROM gear_readings WHERE landed_at < TIMESTAMP '2026-02-01'
), changes AS (
    SELECT * FROM both_inputs
    WINDOW in_order AS (PARTITION BY history, gear_id ORDER BY snapshot_at)
    QUALIFY row_number() OVER in_order = 1 OR km IS DISTINCT FROM lag(km) OVER in_order
), intervals AS (
    SELECT history, gear_id, snapshot_at AS valid_from, km,
           lead(snapshot_at) OVER (PARTITION BY history, gear_id ORDER BY snapshot_at) AS valid_to
    FROM changes
)
SELECT gear_id, valid_from, m.valid_to, m.km::DOUBLE AS distance_km,
       CASE WHEN s.history IS NULL THEN 'new'
            WHEN s.valid_to IS DISTINCT FROM m.valid_to THEN 'shifted'
            ELSE 'kept' END AS change
FROM (FROM intervals WHERE history = 'merged') m
LEFT JOIN (FROM intervals WHERE history = 'stored') s USING (gear_id, valid_from)
