SELECT landed_at::DATE AS batch_date, snapshot_at::DATE AS run_date, count(*) AS records,
       count(DISTINCT record_no) AS distinct_records, count(DISTINCT (athlete_id, snapshot_at)) AS runs,
       count(DISTINCT id) AS activities
FROM activity_snapshots
GROUP BY ALL
