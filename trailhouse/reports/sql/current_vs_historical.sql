SELECT athlete_id, snapshot_type, count(*) AS activities, count(DISTINCT snapshot_month_key) AS months,
       sum(km)::DOUBLE AS distance_km, sum(km) / months AS km_per_month, sum(mins) / months AS minutes_per_month,
       sum(gain) / months AS gain_per_month, avg(avg_heart_rate) AS avg_heart_rate
FROM activity_figures
WHERE start_date_time IS NOT NULL
GROUP BY athlete_id, snapshot_type
