WITH dated AS (
    SELECT *, date_trunc('week', calendar_date)::DATE AS week_start
    FROM activity_figures WHERE calendar_date IS NOT NULL
), weeks AS (
    SELECT athlete_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM dated GROUP BY athlete_id
)
SELECT athlete_id, yearweek(week_start)::INT AS week_key, week_start,
       printf('W%02d %02d', week(week_start), isoyear(week_start) % 100) AS week_year, count(activity_id) AS activities,
       sum(km)::DOUBLE AS distance_km, sum(mins)::DOUBLE AS moving_time_min, sum(gain) AS elevation_gain_m
FROM weeks LEFT JOIN dated USING (athlete_id, week_start)
GROUP BY athlete_id, week_start
