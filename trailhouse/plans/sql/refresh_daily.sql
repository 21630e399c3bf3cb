WITH facts AS (
    SELECT strftime(start_date_time, '%Y%m')
               || CASE WHEN start_date_time >= DATE '2026-02-01' THEN '-Current' ELSE '-Historical' END AS snapshot,
           true AS is_activity, (distance_m / 1000)::VARCHAR::DECIMAL(28, 2) AS km
    FROM merged_activities
    UNION ALL
    SELECT snapshot_id, false, NULL FROM wear_log
)
SELECT coalesce(snapshot, '(unknown)') AS snapshot_id, count(*) FILTER (is_activity) AS activities,
       count(*) FILTER (NOT is_activity) AS gear_states, sum(km)::DOUBLE AS distance_km
FROM facts
GROUP BY 1
