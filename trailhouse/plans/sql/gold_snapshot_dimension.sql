SELECT *, snapshot_month_key || ' (' || snapshot_type || ')' AS snapshot_label
FROM (
    SELECT snapshot_month_key, snapshot_type, snapshot_id FROM activity_figures WHERE start_date_time IS NOT NULL
    UNION
    SELECT snapshot_month_key, snapshot_type, snapshot_id FROM wear_log
)
