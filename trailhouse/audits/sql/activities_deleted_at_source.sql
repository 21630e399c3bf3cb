SELECT activity_id, s.athlete_id, start_date_time,
       greatest(last_updated, max(r.snapshot_at)) AS last_seen_at, checked_at
FROM staged_activities s
JOIN (SELECT athlete_id, max(snapshot_at) AS checked_at FROM activity_snapshots GROUP BY ALL) USING (athlete_id)
LEFT JOIN activity_snapshots r ON r.athlete_id = s.athlete_id AND r.id = s.activity_id
WHERE last_updated < checked_at
GROUP BY activity_id, s.athlete_id, start_date_time, last_updated, checked_at
HAVING count(*) FILTER (r.snapshot_at = checked_at) = 0
