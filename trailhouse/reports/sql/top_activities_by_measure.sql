SELECT sport_category, measure_name,
       (row_number() OVER (PARTITION BY sport_category, measure_name ORDER BY value DESC, activity_id))::INT AS rank_no,
       activity_id, athlete_id, activity_name, value
FROM (
    SELECT *, unnest(['distance_km', 'elevation_gain_m', 'vam_mh']) AS measure_name,
           unnest([km::DOUBLE, gain, vam]) AS value
    FROM categorized
)
WHERE value > 0
QUALIFY rank_no <= 10
