SELECT kind, file_id, athlete_id, file_name, reason FROM judged_files WHERE reason IS NOT NULL
