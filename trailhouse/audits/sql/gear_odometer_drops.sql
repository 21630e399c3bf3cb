SELECT gear_id, snapshot_at, lag(snapshot_at) OVER in_order AS previous_at,
       (lag(km) OVER in_order)::DOUBLE AS previous_km, km::DOUBLE AS distance_km,
       CASE WHEN km = 0 THEN 'reset'
            WHEN snapshot_at > min(snapshot_at) OVER (PARTITION BY gear_id, km) THEN 'return'
            ELSE 'correction' END AS kind
FROM gear_readings
WHERE km IS NOT NULL
WINDOW in_order AS (PARTITION BY gear_id ORDER BY snapshot_at)
QUALIFY distance_km < previous_km
