SELECT date_trunc('hour', snapshot_at) AS window_start, count(*) AS deliveries, count(DISTINCT record_no) AS records,
       count(DISTINCT record_no) FILTER (landed_at > snapshot_at + INTERVAL 1 HOUR) AS late_records,
       count(DISTINCT record_no) FILTER (id IS NULL) AS records_without_id,
       count(DISTINCT (athlete_id, snapshot_at)) AS runs
FROM activity_snapshots
GROUP BY 1
