SELECT unnest(cards, recursive := true)
FROM (
    SELECT [
        ('activities_count', count(*)::DOUBLE, 'activities'),
        ('gears_count', (SELECT count(DISTINCT gear_id) FROM gear_snapshots), 'gears'),
        ('total_distance', sum(km), 'km'),
        ('avg_distance', avg(km), 'km'),
        ('total_elevation_gain', sum(gain), 'm'),
        ('avg_elevation_gain', avg(gain), 'm'),
        ('total_moving_time', sum(mins), 'min'),
        ('avg_moving_time', avg(mins), 'min'),
        ('total_moving_time_hmin', sum(mins), 'h min'),
        ('avg_heart_rate', avg(avg_heart_rate), 'bpm'),
        ('avg_max_heart_rate', avg(max_heart_rate), 'bpm'),
        ('avg_power', avg(avg_power), 'W'),
        ('avg_vam', avg(vam), 'm/h'),
        ('pace', CASE WHEN sum(km) <> 0 THEN sum(mins)::DOUBLE / sum(km)::DOUBLE ELSE 0 END, 'min/km'),
        ('speed', CASE WHEN sum(mins) <> 0 THEN sum(km)::DOUBLE / (sum(mins)::DOUBLE / 60) ELSE 0 END, 'km/h')
    ]::STRUCT(measure_name VARCHAR, value DOUBLE, unit VARCHAR)[] AS cards
    FROM activity_figures
)
