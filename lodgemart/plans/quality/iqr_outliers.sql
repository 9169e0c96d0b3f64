WITH numbers AS (
    SELECT unnest(['price', 'availability_365', 'number_of_reviews']) AS column_name,
           nullif(unnest([price, availability_365, number_of_reviews]), 'NaN') AS x
    FROM listings_summary
), fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, q3 - q1 AS iqr,
           q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
    FROM numbers
    GROUP BY column_name
), counted AS (
    SELECT fences.*, count(x) AS n,
           count(*) FILTER (x < lower_bound OR x > upper_bound) AS outlier_count
    FROM numbers
    JOIN fences USING (column_name)
    GROUP BY ALL
)
SELECT column_name,
       round_even(COLUMNS('^(q1|q3|iqr|.*_bound)$') * 100, 0) / 100,
       outlier_count,
       round_even(outlier_count / nullif(n, 0) * 100 * 100, 0) / 100 AS outlier_rate_pct
FROM counted
