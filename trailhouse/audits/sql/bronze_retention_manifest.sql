WITH ranked AS (
    SELECT file_id, row_number() OVER (PARTITION BY as_long ORDER BY snapshot_at DESC, file_id DESC) = 1 AS wins
    FROM file_values WHERE kind = 'activity' AND field = 'id' AND as_long IS NOT NULL
), counted AS (
    SELECT file_id, athlete_id, reason,
           (SELECT count(*) FROM ranked r WHERE r.file_id = f.file_id AND wins) AS winning_elements,
           (SELECT count(*) FROM ranked r WHERE r.file_id = f.file_id AND NOT wins) AS superseded_elements,
           (SELECT count(*) FROM file_objects o WHERE o.file_id = f.file_id AND o.kind = f.kind) AS elements
    FROM judged_files f WHERE kind = 'activity'
)
SELECT file_id, athlete_id,
       CASE WHEN reason IS NOT NULL THEN 'unusable' WHEN winning_elements > 0 THEN 'needed' ELSE 'redundant' END AS status,
       winning_elements, superseded_elements, elements - winning_elements - superseded_elements AS rejected_elements
FROM counted
