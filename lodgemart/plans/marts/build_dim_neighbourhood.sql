SELECT * FROM neighbourhood_rows
