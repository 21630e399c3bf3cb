WITH snapshots AS (
    SELECT strftime(start_date_time, '%Y%m')::INT, start_date_time >= TIMESTAMP '2026-02-01'
    FROM merged_activities WHERE start_date_time IS NOT NULL
    UNION
    SELECT snapshot_month_key, snapshot_type = 'Current' FROM wear_log
)
SELECT 'bronze' AS step_name, 1 AS finished_in,
       (SELECT count(*) FROM activity_snapshots) + (SELECT count(*) FROM gear_snapshots) AS row_count
UNION ALL SELECT unnest(['silver_activities', 'gold_activities']), 1, count(*) FROM merged_activities
UNION ALL SELECT unnest(['silver_gears', 'gold_gears']), 2, count(*) FROM wear_log
UNION ALL SELECT 'dim_snapshot', 2, count(*) FROM snapshots
UNION ALL SELECT 'dim_calendar', 2, DATE '2027-01-01' - DATE '2023-01-01'
