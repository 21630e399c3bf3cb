SELECT athlete_id, month_key, total::DOUBLE AS moving_time_min,
       CASE WHEN whole >= 60 THEN printf('%dh %02dmin', whole // 60, whole % 60)
            WHEN whole > 0 THEN whole || 'min' END AS moving_time_text
FROM (
    SELECT athlete_id, coalesce(strftime(calendar_date, '%Y%m')::INT, 0) AS month_key, sum(mins) AS total,
           round(sum(mins))::BIGINT AS whole
    FROM activity_figures
    GROUP BY ALL
)
