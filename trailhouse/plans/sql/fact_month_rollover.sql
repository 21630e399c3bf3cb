SELECT activity_id, '202601-Current' AS old_snapshot_id, '202601-Historical' AS new_snapshot_id,
       activity_id || '-' || old_snapshot_id AS old_activity_key,
       activity_id || '-' || new_snapshot_id AS new_activity_key
FROM staged_activities
WHERE strftime(start_date_time, '%Y%m') = '202601'
