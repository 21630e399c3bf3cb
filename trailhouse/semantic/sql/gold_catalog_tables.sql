WITH months AS (SELECT unnest([202601, 202602]) AS reporting_month), facts AS (
    SELECT reporting_month, 'fct_activities' AS table_name, snapshot_month_key AS month, km,
           snapshot_month_key >= reporting_month AS is_current
    FROM months, activity_figures
    UNION ALL
    SELECT reporting_month, 'fct_gears', snapshot_month_key, km, snapshot_type = 'Current' FROM months, wear_log
), stored AS (
    FROM facts
    UNION ALL SELECT DISTINCT reporting_month, 'dim_snapshot', month, NULL, is_current FROM facts WHERE month IS NOT NULL
    UNION ALL SELECT reporting_month, 'dim_gears', NULL, NULL, NULL FROM months, latest_gears
    UNION ALL SELECT reporting_month, 'dim_calendar', NULL, NULL, strftime(d, '%Y%m')::INT = reporting_month
    FROM months, generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (d)
), named AS (
    SELECT *, unnest(['fct_activities', 'fct_gears', 'dim_snapshot', 'dim_calendar', 'dim_gears']) AS table_name
    FROM months
)
SELECT reporting_month, table_name, count(stored.table_name) AS row_count,
       CASE WHEN table_name <> 'dim_gears' THEN count(*) FILTER (is_current) END AS current_rows,
       sum(km)::DOUBLE AS distance_km
FROM named LEFT JOIN stored USING (reporting_month, table_name)
GROUP BY 1, 2
