WITH headlines AS (
    SELECT filter_id, count(*) AS listings,
           avg(price_clean) AS avg_price, avg(review_scores_rating) AS avg_rating,
           count(*) FILTER (host_is_superhost = 't') / count(*) AS superhost_pct,
           sum(revenue_estimate_calc) AS total_revenue, avg(occupancy_rate_calc) AS avg_occupancy
    FROM selected_listings
    GROUP BY filter_id
), days AS (
    SELECT filter_id, count(*) AS days, count(*) FILTER (available) / count(*) AS availability_rate
    FROM selected_listings
    JOIN clean_days ON listing_id = id AND date IS NOT NULL
    GROUP BY filter_id
), reviews AS (
    SELECT filter_id, count(date) AS reviews
    FROM selected_listings
    JOIN clean_detailed_reviews ON listing_id = selected_listings.id
    GROUP BY filter_id
), hosts AS (
    SELECT filter_id, host_name AS top_host
    FROM selected_listings
    WHERE host_name IS NOT NULL
    GROUP BY filter_id, host_name
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, host_name) = 1
)
SELECT filter_id, coalesce(listings, 0) AS total_listings,
       avg_price, avg_rating, superhost_pct, total_revenue, avg_occupancy,
       coalesce(days, 0) AS calendar_days, availability_rate,
       coalesce(reviews, 0) AS review_count, top_host
FROM dashboard_filters
LEFT JOIN headlines USING (filter_id)
LEFT JOIN days USING (filter_id)
LEFT JOIN reviews USING (filter_id)
LEFT JOIN hosts USING (filter_id)
