WITH facts AS (
    SELECT 'activities' AS fact_name, gear_id, activity_date AS d, snapshot_id FROM activity_figures
    UNION ALL
    SELECT 'gears', gear_id, ingested_at::DATE, snapshot_id FROM wear_log
), used AS (
    SELECT fact_name, unnest(['gear', 'calendar', 'snapshot']) AS dimension_name,
           unnest([gear_id, d::VARCHAR, snapshot_id]) AS used_key,
           unnest([gear_id IN (SELECT gear_id FROM gear_snapshots), year(d) BETWEEN 2023 AND 2026, true]) AS is_known,
           1 AS one
    FROM facts
)
SELECT fact_name, dimension_name, count(one) AS fact_rows, count(one) - count(used_key) AS null_rows,
       count(used_key) FILTER (NOT is_known) AS orphan_rows,
       count(DISTINCT used_key) FILTER (NOT is_known) AS orphan_keys
FROM (
    SELECT fact_name, unnest(['gear', 'calendar', 'snapshot']) AS dimension_name
    FROM (SELECT unnest(['activities', 'gears']) AS fact_name)
) LEFT JOIN used USING (fact_name, dimension_name)
GROUP BY 1, 2
