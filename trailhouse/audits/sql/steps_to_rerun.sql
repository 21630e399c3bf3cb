WITH RECURSIVE steps AS (
    SELECT *
    FROM (SELECT DISTINCT run_id, graph_name FROM step_runs)
    JOIN (SELECT DISTINCT graph_name, step_name FROM step_dependencies) USING (graph_name)
    LEFT JOIN (
        FROM step_runs QUALIFY row_number() OVER (PARTITION BY run_id, graph_name, step_name ORDER BY log_no DESC) = 1
    ) USING (run_id, graph_name, step_name)
), affected AS (
    SELECT run_id, graph_name, step_name, CASE WHEN status = 'Succeeded' THEN 'stale' ELSE 'unfinished' END AS reason,
           0 AS depth
    FROM steps s
    WHERE status IS DISTINCT FROM 'Succeeded' OR EXISTS (
        FROM step_dependencies d JOIN steps n ON n.graph_name = d.graph_name AND n.step_name = d.needs_step
        WHERE d.graph_name = s.graph_name AND d.step_name = s.step_name AND n.run_id = s.run_id
          AND s.started_at < n.ended_at
    )
    UNION
    SELECT run_id, a.graph_name, d.step_name, 'downstream', depth + 1
    FROM affected a JOIN step_dependencies d ON d.graph_name = a.graph_name AND d.needs_step = a.step_name
    WHERE depth < (SELECT count(*) FROM step_dependencies)
)
SELECT run_id, graph_name, step_name, arg_min(reason, depth) AS reason, min(depth) AS depth
FROM affected GROUP BY 1, 2, 3
