SELECT gear_id, min(d) AS first_date, max(d) AS last_date, count(*) AS covered_days,
       max(d) - min(d) + 1 - count(*) AS missed_days, count(*) FILTER (gap > 0) AS gaps,
       coalesce(max(gap), 0)::INT AS longest_gap_days, (DATE '2026-02-28' - max(d))::INT AS stale_days
FROM (
    SELECT *, lead(d) OVER (PARTITION BY gear_id ORDER BY d) - d - 1 AS gap
    FROM (SELECT DISTINCT gear_id, snapshot_at::DATE AS d FROM gear_snapshots)
)
GROUP BY gear_id
