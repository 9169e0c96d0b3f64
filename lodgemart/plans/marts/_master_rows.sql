SELECT clean_listings.*,
       review_figures.* EXCLUDE (listing_id),
       calendar_figures.* EXCLUDE (listing_id),
       round_even(days_booked * price_clean * 100, 0) / 100 AS revenue_estimate_calc,
       round_even(median_price * 100, 0) / 100 AS neighbourhood_median_price,
       listing_density AS neighbourhood_listing_count,
       round_even((coalesce(hosts_time_as_host_years, 0)
                   + coalesce(hosts_time_as_host_months, 0) / 12) * 100, 0) / 100
           AS host_tenure_years,
       round_even(number_of_reviews / (nullif(last_review - first_review, 0) / 30.44e0) * 1e3, 0)
           / 1e3 AS review_frequency,
       round_even(price_clean / nullif(bedrooms, 0) * 100, 0) / 100 AS price_per_bedroom
FROM clean_listings
LEFT JOIN review_figures ON review_figures.listing_id = id
LEFT JOIN calendar_figures ON calendar_figures.listing_id = id
LEFT JOIN neighbourhood_figures ON neighbourhood_name = neighbourhood_cleansed
