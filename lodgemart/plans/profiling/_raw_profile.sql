SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       round_even(null_count / row_count * 100 * 100, 0) / 100 AS null_rate_pct,
       count(DISTINCT value) AS unique_values
FROM raw_cells
GROUP BY table_name, column_name
