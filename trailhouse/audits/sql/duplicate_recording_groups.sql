WITH RECURSIVE links AS (
    SELECT a.activity_id AS here, b.activity_id AS there
    FROM staged_activities a JOIN staged_activities b USING (athlete_id, sport_type)
    WHERE a.activity_id <> b.activity_id AND a.distance_m > 0 AND b.distance_m > 0
      AND abs(epoch_us(a.start_date_time) - epoch_us(b.start_date_time)) <= 120000000
      AND least(a.distance_m, b.distance_m) >= 0.98::DOUBLE * greatest(a.distance_m, b.distance_m)
), reachable AS (
    SELECT here AS activity_id, here AS reached FROM links
    UNION
    SELECT activity_id, there FROM reachable JOIN links ON here = reached
)
SELECT activity_id, athlete_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size,
       activity_id = min(reached) AS is_kept
FROM reachable JOIN staged_activities USING (activity_id)
GROUP BY activity_id, athlete_id
