SELECT table_name, avg(null_rate_pct) AS avg_null_rate_pct FROM raw_profile GROUP BY ALL
