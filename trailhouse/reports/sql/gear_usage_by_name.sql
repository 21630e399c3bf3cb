SELECT *, activities / sum(activities) OVER (PARTITION BY athlete_id, gear_kind) AS activity_share
FROM (
    SELECT a.athlete_id, CASE sport_category WHEN 'Running' THEN 'shoes' ELSE 'bikes' END AS gear_kind,
           coalesce(name, '(unknown)') AS gear_name, count(*) AS activities, max(activity_date) AS last_used,
           sum(a.km)::DOUBLE AS distance_km, sum(mins)::DOUBLE AS moving_time_min, sum(gain) AS elevation_gain_m
    FROM categorized a LEFT JOIN latest_gears USING (gear_id)
    WHERE sport_category IN ('Running', 'Cycling')
    GROUP BY ALL
)
