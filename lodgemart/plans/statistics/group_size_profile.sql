SELECT count(*) AS groups_before, coalesce(sum(size), 0)::BIGINT AS rows_before,
       avg(size) AS mean_size, stddev_samp(size) AS std_size, min(size) AS min_size,
       quantile_cont(size, 0.25) AS q1_size, quantile_cont(size, 0.5) AS median_size,
       quantile_cont(size, 0.75) AS q3_size, max(size) AS max_size,
       count(*) FILTER (size < 5) AS small_groups,
       count(*) FILTER (size >= 5) AS groups_after,
       coalesce(sum(size) FILTER (size >= 5), 0)::BIGINT AS rows_after
FROM (
    SELECT count(*) AS size
    FROM listing_rows
    WHERE has_price AND neighbourhood_name IS NOT NULL
    GROUP BY neighbourhood_name
)
