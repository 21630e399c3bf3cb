SELECT * FROM file_gear_states
