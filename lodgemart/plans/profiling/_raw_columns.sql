SELECT table_name, column_name, CAST(ordinal_position AS INT) AS ordinal_position,
       replace(lower(split_part(data_type, ' ', 1)), 'varchar', 'string') AS data_type
FROM information_schema.columns
