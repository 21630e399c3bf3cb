SELECT athlete_id, run_at, gear_id, http_status,
       CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS landed,
       CASE WHEN landed THEN 'gear_' || gear_id || strftime(run_at, '_%Y%m%d_%H%M%S.json') END AS file_name,
       count(*) OVER same_call AS attempts
FROM (SELECT DISTINCT * FROM api_responses WHERE gear_id <> '')
WINDOW same_call AS (PARTITION BY athlete_id, run_at, gear_id)
QUALIFY response_no = max(response_no) OVER same_call
