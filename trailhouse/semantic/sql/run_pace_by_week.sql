WITH weeks AS (
    SELECT athlete_id, coalesce(yearweek(calendar_date), 0)::INT AS week_key, count(*) AS runs,
           (sum(mins) * 100)::HUGEINT AS m, (sum(km) * 100)::HUGEINT AS k
    FROM categorized
    WHERE sport_category = 'Running'
    GROUP BY ALL
)
SELECT athlete_id, week_key, runs, CASE WHEN k <> 0 THEN (m / 100) / (k / 100) ELSE 0 END AS pace_min_km,
       printf('%d:%02d min/km', s // 60, s % 60) AS pace_text
FROM (SELECT *, (CASE WHEN m * k > 0 THEN (120 * m + k) // (2 * k) ELSE 0 END)::BIGINT AS s FROM weeks)
