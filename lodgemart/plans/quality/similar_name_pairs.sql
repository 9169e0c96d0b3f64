SELECT * FROM matching_rows
