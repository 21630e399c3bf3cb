SELECT athlete_id, gear_id, b.found IS NOT NULL AS in_batch, s.found IS NOT NULL AS in_staged
FROM (SELECT DISTINCT athlete_id, gear_id, true AS found FROM activity_snapshots WHERE gear_id <> '') b
FULL JOIN (SELECT DISTINCT athlete_id, gear_id, true AS found FROM staged_activities WHERE gear_id <> '') s
    USING (athlete_id, gear_id)
