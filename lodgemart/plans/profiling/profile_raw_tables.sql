SELECT table_name, column_name, data_type AS dtype,
       row_count, null_count, null_rate_pct, unique_values
FROM raw_profile
JOIN raw_columns USING (table_name, column_name)
