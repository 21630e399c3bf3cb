WITH snapshots AS (
    SELECT strftime(start_date_time, '%Y%m'), start_date_time >= TIMESTAMP '2026-02-01'
    FROM file_activities WHERE start_date_time IS NOT NULL
    UNION
    SELECT strftime(ingested_at, '%Y%m'),
           row_number() OVER (PARTITION BY gear_id ORDER BY ingested_at DESC, file_id DESC) = 1
    FROM file_gear_states
)
SELECT unnest(['stg_activities', 'fct_activities']) AS table_name, count(*) AS row_count FROM file_activities
UNION ALL SELECT unnest(['stg_gears', 'fct_gears']), count(*) FROM file_gear_states
UNION ALL SELECT 'dim_gears', count(DISTINCT gear_id) FROM file_gear_states
UNION ALL SELECT 'dim_snapshot', count(*) FROM snapshots
UNION ALL SELECT 'dim_calendar', DATE '2027-01-01' - DATE '2023-01-01'
