SELECT *, neighbourhood_cleansed AS neighbourhood, neighbourhood_group_cleansed AS region
FROM master_rows
WHERE NOT flag_invalid
