WITH attempts AS (
    SELECT started_at, ended_at, ended_at + INTERVAL 300 SECOND AS released_at
    FROM (SELECT DISTINCT * FROM step_runs) WHERE ended_at > started_at
), instants AS (
    SELECT unnest([started_at, ended_at, released_at]) AS since FROM attempts
    UNION SELECT unnest(generate_series(started_at::DATE::TIMESTAMP, released_at, INTERVAL 1 DAY)) FROM attempts
), stretches AS (
    SELECT since, micros, count(*) FILTER (since < ended_at AND since >= started_at) AS running,
           bool_or(since < released_at) AS is_up, bool_and(since = started_at) AS is_cold
    FROM (SELECT since, epoch_us(lead(since) OVER (ORDER BY since)) - epoch_us(since) AS micros FROM instants)
    JOIN attempts ON since BETWEEN started_at AND released_at
    GROUP BY since, micros
)
SELECT since::DATE AS usage_date, sum(running * micros) / 1e6 AS step_seconds,
       sum(least(running, 1) * micros) / 1e6 AS busy_seconds, sum(micros) / 1e6 AS session_seconds,
       max(running) AS peak_steps, count(*) FILTER (is_cold) AS cold_starts
FROM stretches WHERE is_up
GROUP BY 1
