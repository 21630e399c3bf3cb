WITH days AS (
    SELECT *, calendar_date - (row_number() OVER (PARTITION BY athlete_id ORDER BY calendar_date))::INT AS island
    FROM (SELECT DISTINCT athlete_id, calendar_date FROM activity_figures WHERE calendar_date IS NOT NULL)
), islands AS (
    SELECT athlete_id, count(*) AS length, min(calendar_date) AS first_day,
           min(calendar_date) - lag(max(calendar_date)) OVER (PARTITION BY athlete_id ORDER BY island) - 1 AS rest
    FROM days GROUP BY athlete_id, island
)
SELECT athlete_id, sum(length)::BIGINT AS active_days, count(*) AS streaks, max(length)::INT AS longest_streak_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_streak_start,
       coalesce(max(rest), 0)::INT AS longest_break_days
FROM islands
GROUP BY athlete_id
