WITH labels AS (
    SELECT unnest(['activity_name', 'sport_type', 'sport_category', 'is_commute', 'device', 'activity_date'])
               AS field_name,
           unnest([activity_name, sport_type, sport_category, is_commute::VARCHAR, device, activity_date::VARCHAR])
               AS value
    FROM (SELECT 1) LEFT JOIN categorized ON true
), figures AS (
    SELECT unnest(['distance_km', 'moving_time_min', 'elevation_gain_m', 'vam_mh', 'avg_heart_rate', 'max_heart_rate',
                   'avg_power']) AS field_name,
           unnest([km::DOUBLE, mins::DOUBLE, gain, vam, avg_heart_rate, max_heart_rate, avg_power]) AS value
    FROM (SELECT 1) LEFT JOIN categorized ON true
)
SELECT field_name, 'none' AS default_summary, count(value) AS filled_rows, count(DISTINCT value) AS distinct_values,
       NULL::DOUBLE AS total
FROM labels GROUP BY field_name
UNION ALL
SELECT field_name, 'sum', count(value), NULL, sum(value) FROM figures GROUP BY field_name
