WITH days AS (SELECT *, calendar_date AS d FROM categorized), periods AS (
    SELECT 'Year' AS grain, year(d) AS sort_key, year(d)::VARCHAR AS label, * FROM days
    UNION ALL SELECT 'Quarter', year(d) * 10 + quarter(d), 'Q' || quarter(d) || strftime(d, ' %y'), * FROM days
    UNION ALL SELECT 'Month', strftime(d, '%Y%m')::INT, strftime(d, '%b %y'), * FROM days
    UNION ALL SELECT 'Week', yearweek(d), printf('W%02d %02d', week(d), isoyear(d) % 100), * FROM days
    UNION ALL SELECT 'Date', strftime(d, '%Y%m%d')::INT, d::VARCHAR, * FROM days
)
SELECT grain, coalesce(sort_key, 0)::INT AS period_key, coalesce(label, '(unknown)') AS period_label, sport_category,
       count(*) AS activities, sum(km)::DOUBLE AS distance_km, sum(mins)::DOUBLE AS moving_time_min,
       sum(gain) AS elevation_gain_m, avg(avg_heart_rate) AS avg_heart_rate,
       CASE WHEN sum(mins) <> 0 THEN sum(km)::DOUBLE / (sum(mins)::DOUBLE / 60) ELSE 0 END AS speed_kmh
FROM periods
GROUP BY ALL
