WITH measured AS (
    SELECT gear_id, athlete_id, CASE gear_id[1] WHEN 'g' THEN 'shoes' WHEN 'b' THEN 'bikes' END AS gear_kind,
           name AS gear_name, distance / 1000 AS odometer_km, retired
    FROM gear_readings WHERE distance > 0
    QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY gear_id)
), lives AS (
    SELECT gear_kind, list(odometer_km ORDER BY odometer_km)[(count(*) + 1) // 2] AS typical_life_km
    FROM measured WHERE retired GROUP BY gear_kind
)
SELECT * EXCLUDE (retired), odometer_km / typical_life_km AS life_used
FROM measured JOIN lives USING (gear_kind)
WHERE retired IS NOT TRUE AND odometer_km >= typical_life_km
