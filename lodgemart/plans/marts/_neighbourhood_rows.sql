SELECT row_number() OVER (ORDER BY neighbourhood_name NULLS FIRST, neighbourhood_group NULLS FIRST)
           AS neighbourhood_id,
       neighbourhood_name, neighbourhood_group, median_price, listing_density, avg_rating
FROM neighbourhood_figures
LEFT JOIN (SELECT DISTINCT * FROM clean_names) ON neighbourhood = neighbourhood_name
