SELECT activity_id,
       CASE WHEN s.last_updated IS NULL THEN 'inserted'
            WHEN r.last_updated IS NULL THEN 'absent'
            WHEN r.last_updated < s.last_updated THEN 'stale'
            WHEN c.athlete_id IS NULL THEN 'unchanged'
            ELSE 'updated' END AS action,
       CASE WHEN c.athlete_id IS NULL THEN s.last_updated ELSE r.last_updated END AS last_updated,
       m.activity_name, m.gear_id
FROM merged_activities m
LEFT JOIN staged_activities s USING (activity_id)
LEFT JOIN latest_records r USING (activity_id)
LEFT JOIN changed_records c USING (activity_id)
