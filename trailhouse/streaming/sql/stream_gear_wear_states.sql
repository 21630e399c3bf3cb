SELECT gear_id, min(snapshot_at) AS first_seen_at, max(snapshot_at) AS last_seen_at, km::DOUBLE AS distance_km,
       count(*) AS sightings, max(snapshot_at) = max(max(snapshot_at)) OVER (PARTITION BY gear_id) AS is_latest
FROM gear_readings
GROUP BY gear_id, km
