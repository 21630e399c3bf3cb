WITH facts AS (
    SELECT snapshot_month_key, snapshot_type, gear_id, km AS logged, true AS is_activity FROM activity_figures
    UNION ALL SELECT snapshot_month_key, snapshot_type, gear_id, NULL, false FROM wear_log
), members AS (
    SELECT CASE WHEN snapshot_month_key IS NULL THEN '(unknown)' ELSE facts.snapshot_type END AS snapshot_type,
           coalesce(snapshot_month_key || ' (' || facts.snapshot_type || ')', '(unknown)') AS snapshot_label,
           count(DISTINCT snapshot_month_key) AS snapshot_months,
           count(*) FILTER (is_primary AND is_activity) AS activities,
           count(*) FILTER (is_primary AND NOT is_activity) AS gear_states,
           (sum(logged) FILTER (is_primary))::DOUBLE AS distance_km
    FROM facts LEFT JOIN latest_gears USING (gear_id)
    GROUP BY 1, 2
)
FROM members
UNION ALL
SELECT snapshot_type, '(all)', count(*), sum(activities)::BIGINT, sum(gear_states)::BIGINT, sum(distance_km)
FROM members WHERE snapshot_months > 0 GROUP BY 1
