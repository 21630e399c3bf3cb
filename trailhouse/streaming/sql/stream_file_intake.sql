SELECT athlete_id, files_loaded, files_rejected, coalesce(elements, 0) AS elements,
       coalesce(activities, 0) AS activities, latest_snapshot_at
FROM (
    SELECT athlete_id, count(*) - count(reason) AS files_loaded, count(reason) AS files_rejected,
           max(snapshot_at) FILTER (reason IS NULL) AS latest_snapshot_at
    FROM judged_files WHERE kind = 'activity' GROUP BY athlete_id
)
LEFT JOIN (
    SELECT athlete_id, count(*) AS elements FROM file_objects WHERE kind = 'activity' GROUP BY ALL
) USING (athlete_id)
LEFT JOIN (
    SELECT athlete_id, count(DISTINCT as_long) AS activities
    FROM file_values WHERE kind = 'activity' AND field = 'id' GROUP BY ALL
) USING (athlete_id)
