SELECT gear_id, snapshot_at, athlete_id, landed_at, floor(distance / 500000) * 500 AS milestone_km,
       distance / 1000 AS odometer_km
FROM gear_readings
WHERE distance IS NOT NULL AND retired IS NOT TRUE
QUALIFY milestone_km >= 500 AND milestone_km > coalesce(max(milestone_km) OVER (
    PARTITION BY gear_id ORDER BY landed_at, snapshot_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
