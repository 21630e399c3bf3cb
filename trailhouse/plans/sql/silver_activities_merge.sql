SELECT * FROM merged_activities
