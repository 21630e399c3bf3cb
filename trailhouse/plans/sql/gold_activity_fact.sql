SELECT snapshot_id, activity_id || '-' || coalesce(snapshot_id, 'Historical') AS snapshot_activity_key, activity_id,
       snapshot_type, snapshot_month_key, activity_date, activity_name, sport_type, sport_category, is_commute,
       km::DOUBLE AS distance_km, mins::DOUBLE AS moving_time_min, gain AS elevation_gain_m, vam AS vam_mh,
       avg_heart_rate, max_heart_rate, avg_power, gear_id, device, athlete_id
FROM categorized
