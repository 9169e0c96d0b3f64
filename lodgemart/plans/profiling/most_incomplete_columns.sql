SELECT table_name, column_name, null_rate_pct, unique_values
FROM raw_profile
WHERE null_rate_pct > 0
ORDER BY null_rate_pct DESC, table_name, column_name
LIMIT 20
