SELECT file_id, element_no, o.athlete_id, o.snapshot_at,
       max(as_long) FILTER (field = 'id') AS activity_id,
       max(as_text) FILTER (field = 'start_date_local') AS start_date_local,
       max(as_text) FILTER (field = 'name') AS activity_name,
       max(as_text) FILTER (field = 'sport_type') AS sport_type,
       max(as_text) FILTER (field = 'gear_id') AS gear_id
FROM file_objects o LEFT JOIN file_values USING (kind, file_id, element_no)
WHERE kind = 'activity'
GROUP BY ALL
