SELECT graph_name, step_name, strftime(started_at, '%Y%m')::INT AS month_key, count(*) AS attempts,
       count(*) FILTER (status NOT IN ('Succeeded', 'InProgress')) AS failures, sum(micros) / 1e6 AS total_seconds,
       list(micros ORDER BY micros NULLS LAST)[(count(micros) + 1) // 2] / 1e6 AS median_seconds,
       list(micros ORDER BY micros NULLS LAST)[(95 * count(micros) + 99) // 100] / 1e6 AS p95_seconds
FROM (
    SELECT DISTINCT *, CASE WHEN ended_at >= started_at THEN epoch_us(ended_at) - epoch_us(started_at) END AS micros
    FROM step_runs
)
GROUP BY 1, 2, 3
