SELECT table_name, column_name, ordinal_position, data_type, true AS is_nullable, row_count
FROM raw_profile
JOIN raw_columns USING (table_name, column_name)
