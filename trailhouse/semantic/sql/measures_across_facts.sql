WITH brands AS (SELECT gear_id, coalesce(brand_name, '(unknown)') AS brand FROM latest_gears), logged AS (
    SELECT coalesce(brand, '(unknown)') AS brand, coalesce(year(calendar_date), 0)::INT AS year,
           count(*) AS activities, sum(km)::DOUBLE AS distance_km
    FROM activity_figures LEFT JOIN brands USING (gear_id)
    GROUP BY 1, 2
), gear_years AS (
    SELECT gear_id, (CASE WHEN year(snapshot_at) BETWEEN 2023 AND 2026 THEN year(snapshot_at) ELSE 0 END)::INT AS year,
           count(is_state) AS states, last(km ORDER BY snapshot_at) FILTER (km IS NOT NULL) AS km
    FROM (FROM gear_readings UNION ALL BY NAME SELECT gear_id, ingested_at AS snapshot_at, 1 AS is_state FROM wear_log)
    GROUP BY 1, 2
), worn AS (
    SELECT brand, year, sum(states)::BIGINT AS states, sum(km)::DOUBLE AS odometer_km
    FROM gear_years JOIN brands USING (gear_id)
    GROUP BY ALL
)
SELECT brand, year, coalesce(activities, 0) AS activities, distance_km, coalesce(states, 0) AS wear_states, odometer_km,
       coalesce(owned, 0) AS gears_count
FROM logged FULL JOIN worn USING (brand, year)
LEFT JOIN (SELECT brand, count(*) AS owned FROM brands GROUP BY ALL) USING (brand)
