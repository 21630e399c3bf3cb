WITH pages AS (
    SELECT athlete_id, run_at, page_no,
           CASE WHEN http_status = 200 AND json_valid(body)
                THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END END AS elements
    FROM api_responses
    WHERE page_no >= 1
    QUALIFY row_number() OVER (PARTITION BY athlete_id, run_at, page_no ORDER BY response_no DESC) = 1
), unbroken AS (
    SELECT * FROM pages WHERE elements > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY athlete_id, run_at ORDER BY page_no)
), stops AS (
    SELECT athlete_id, run_at, (count(page_no) + 1)::INT AS stop_page, coalesce(sum(elements), 0)::BIGINT AS total
    FROM (SELECT DISTINCT athlete_id, run_at FROM api_responses) LEFT JOIN unbroken USING (athlete_id, run_at)
    GROUP BY ALL
)
SELECT s.athlete_id, s.run_at, CASE WHEN elements = 0 THEN 'landed' ELSE 'failed' END AS outcome, stop_page,
       CASE WHEN elements = 0 THEN strftime(s.run_at, 'activities_full_history_%Y%m%d_%H%M%S.json') END AS file_name,
       CASE WHEN elements = 0 THEN total END AS activity_count
FROM stops s LEFT JOIN pages p ON p.athlete_id = s.athlete_id AND p.run_at = s.run_at AND p.page_no = s.stop_page
