WITH days AS (
    SELECT gear_id, snapshot_at, km, coalesce(km - lag(km) OVER (PARTITION BY gear_id ORDER BY snapshot_at), 0) AS added,
           CASE WHEN year(snapshot_at) BETWEEN 2023 AND 2026 THEN snapshot_at::DATE END AS d
    FROM gear_readings WHERE km IS NOT NULL
), periods AS (
    SELECT 'Year' AS grain, year(d) AS sort_key, year(d)::VARCHAR AS label, * FROM days
    UNION ALL SELECT 'Quarter', year(d) * 10 + quarter(d), 'Q' || quarter(d) || strftime(d, ' %y'), * FROM days
    UNION ALL SELECT 'Month', strftime(d, '%Y%m')::INT, strftime(d, '%b %y'), * FROM days
    UNION ALL SELECT 'Week', yearweek(d), printf('W%02d %02d', week(d), isoyear(d) % 100), * FROM days
    UNION ALL SELECT 'Date', strftime(d, '%Y%m%d')::INT, d::VARCHAR, * FROM days
), per_gear AS (
    SELECT grain, sort_key, label, gear_id, last(km ORDER BY snapshot_at) AS km, sum(added) AS added
    FROM periods GROUP BY ALL
)
SELECT grain, coalesce(sort_key, 0)::INT AS period_key, coalesce(label, '(unknown)') AS period_label,
       coalesce(brand_name, '(unknown)') AS brand, count(*) AS gears_read, sum(per_gear.km)::DOUBLE AS odometer_km,
       sum(added)::DOUBLE AS wear_km
FROM per_gear JOIN latest_gears USING (gear_id)
GROUP BY ALL
