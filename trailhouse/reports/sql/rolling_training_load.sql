WITH timed AS (SELECT * FROM activity_figures WHERE activity_date IS NOT NULL AND moving_time_s > 0)
SELECT d.athlete_id, d.activity_date,
       sum(moving_time_s) FILTER (t.activity_date = d.activity_date) / 60 AS day_min,
       sum(moving_time_s) FILTER (d.activity_date - t.activity_date < 7) / 60 AS last_7_min,
       sum(moving_time_s) / 60 AS last_28_min,
       coalesce(sum(elevation_gain_m) FILTER (d.activity_date - t.activity_date < 7 AND elevation_gain_m > 0), 0)
           AS last_7_gain_m,
       last_7_min / (last_28_min / 4) AS load_ratio
FROM (SELECT DISTINCT athlete_id, activity_date FROM timed) d
JOIN timed t ON t.athlete_id = d.athlete_id AND d.activity_date - t.activity_date BETWEEN 0 AND 27
GROUP BY d.athlete_id, d.activity_date
