SELECT * FROM file_activities
