WITH states AS (
    SELECT * FROM step_runs
    QUALIFY row_number() OVER (PARTITION BY run_id, graph_name, step_name ORDER BY log_no DESC) = 1
), counted AS (
    SELECT run_id, graph_name, count(step_name) AS required,
           count(*) FILTER (status = 'Succeeded') AS succeeded_steps,
           count(log_no) FILTER (coalesce(status, 'InProgress') = 'InProgress') AS open_steps,
           count(*) FILTER (status NOT IN ('Succeeded', 'InProgress')) AS failed_steps,
           count(step_name) - count(log_no) AS skipped_steps,
           arg_min(step_name, log_no) FILTER (status NOT IN ('Succeeded', 'InProgress')) AS first_failed_step
    FROM (SELECT DISTINCT run_id, graph_name FROM step_runs)
    LEFT JOIN (SELECT DISTINCT graph_name, step_name FROM step_dependencies) USING (graph_name)
    LEFT JOIN states USING (run_id, graph_name, step_name)
    GROUP BY 1, 2
)
SELECT run_id, graph_name,
       CASE WHEN failed_steps > 0 THEN 'Failure' WHEN required > 0 AND succeeded_steps = required THEN 'Success'
            ELSE 'Incomplete' END AS outcome,
       succeeded_steps, open_steps, failed_steps, skipped_steps, first_failed_step
FROM counted
