SELECT id, neighbourhood_cleansed, price_clean,
       review_count_scraped, first_review_scraped, last_review_scraped,
       days_tracked, days_booked, occupancy_rate_calc, revenue_estimate_calc,
       neighbourhood_median_price, neighbourhood_listing_count
FROM master_rows
