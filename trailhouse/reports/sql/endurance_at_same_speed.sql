SELECT *, lag(quarter_key) OVER in_order AS previous_quarter_key,
       avg_heart_rate / lag(avg_heart_rate) OVER in_order AS heart_rate_ratio
FROM (
    SELECT athlete_id, floor(avg_speed_ms * 4)::INT AS speed_band,
           (year(start_date_time) * 10 + quarter(start_date_time))::INT AS quarter_key, count(*) AS runs,
           avg(avg_heart_rate) AS avg_heart_rate
    FROM staged_activities
    WHERE sport_type = 'Run' AND start_date_time IS NOT NULL AND avg_speed_ms > 0 AND avg_speed_ms < 10
      AND avg_heart_rate > 0
    GROUP BY 1, 2, 3
)
WINDOW in_order AS (PARTITION BY athlete_id, speed_band ORDER BY quarter_key)
