SELECT * FROM clean_names
