WITH monthly AS (
    SELECT athlete_id, year(calendar_date) AS y, month(calendar_date) AS m, sum(coalesce(km, 0)) AS km
    FROM activity_figures WHERE calendar_date IS NOT NULL GROUP BY ALL
)
SELECT a.athlete_id, (a.y * 100 + a.m)::INT AS month_key, a.km::DOUBLE AS distance_km,
       (sum(b.km) FILTER (b.y = a.y))::DOUBLE AS ytd_km,
       coalesce(sum(b.km) FILTER (b.y = a.y - 1), 0)::DOUBLE AS prior_ytd_km,
       ytd_km / nullif(prior_ytd_km, 0) AS ytd_ratio
FROM monthly a JOIN monthly b ON b.athlete_id = a.athlete_id AND b.m <= a.m
GROUP BY a.athlete_id, a.y, a.m, a.km
