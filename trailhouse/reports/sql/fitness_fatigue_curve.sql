WITH loads AS (
    SELECT athlete_id, calendar_date AS activity_date, sum(moving_time_s) / 60 AS load_min
    FROM activity_figures WHERE calendar_date IS NOT NULL AND moving_time_s > 0 GROUP BY 1, 2
)
SELECT d.athlete_id, d.activity_date, d.load_min,
       sum(e.load_min / 42 * pow(41 / 42, d.activity_date - e.activity_date)) AS fitness,
       sum(e.load_min / 7 * pow(6 / 7, d.activity_date - e.activity_date)) AS fatigue, fatigue / fitness AS strain
FROM loads d JOIN loads e ON e.athlete_id = d.athlete_id AND e.activity_date <= d.activity_date
GROUP BY 1, 2, 3
