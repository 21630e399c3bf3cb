SELECT activity_id, sport_category, a.km::DOUBLE AS distance_km,
       CASE WHEN g.gear_id IS NULL THEN '(unknown)' ELSE name END AS gear_name,
       CASE WHEN g.gear_id IS NULL THEN '(unknown)' ELSE brand_name END AS brand, retired AS is_retired,
       coalesce(strftime(calendar_date, '%b %y'), '(unknown)') AS month_year,
       coalesce(printf('W%02d %02d', week(calendar_date), isoyear(calendar_date) % 100), '(unknown)') AS week_year,
       isodow(calendar_date) >= 6 AS is_weekend,
       coalesce(snapshot_month_key || ' (' || snapshot_type || ')', '(unknown)') AS snapshot_label
FROM categorized a LEFT JOIN latest_gears g ON g.gear_id = a.gear_id
