SELECT sport_category, coalesce(year(calendar_date) * 10 + quarter(calendar_date), 0)::INT AS quarter_key,
       count(*) AS activities, avg(vam) AS avg_vam_mh, avg(vam) FILTER (vam <> 0) AS avg_nonzero_vam_mh,
       3600 * sum(elevation_gain_m) FILTER (moving_time_s > 0)
           / sum(moving_time_s) FILTER (moving_time_s > 0 AND elevation_gain_m IS NOT NULL) AS overall_vam_mh
FROM categorized
GROUP BY 1, 2
