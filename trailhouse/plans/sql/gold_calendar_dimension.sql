WITH days AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d)
SELECT d AS date, year(d)::INT AS year, month(d)::INT AS month_number, monthname(d) AS month_name,
       'Q' || quarter(d) AS quarter, 'Q' || quarter(d) || strftime(d, ' %y') AS quarter_year,
       (year(d) * 10 + quarter(d))::INT AS quarter_key, strftime(d, '%b %y') AS month_year,
       strftime(d, '%Y%m')::INT AS month_key, week(d)::INT AS week_number,
       printf('W%02d %02d', week(d), isoyear(d) % 100) AS week_year, yearweek(d)::INT AS week_key,
       (dayofweek(d) + 1)::INT AS day_of_week_number, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend,
       month_key = 202602 AS is_current_month,
       (SELECT count(*) FROM staged_activities WHERE start_date_time::DATE = d) AS activities,
       (SELECT count(*) FROM gear_snapshots WHERE snapshot_at::DATE = d) AS gear_snapshots
FROM days
