SELECT *, row_number() OVER (PARTITION BY filter_id, facet ORDER BY value)::INT AS position
FROM offered_values
