SELECT *,
       coalesce(price_clean < 0 OR latitude NOT BETWEEN 46 AND 47
                OR longitude NOT BETWEEN 6 AND 7.5, false) AS flag_invalid
FROM (
    SELECT id, name, host_id,
           since.day AS host_since,
           region.place AS neighbourhood_group,
           area.place AS neighbourhood,
           round_even(latitude * 1e5, 0) / 1e5 AS latitude,
           round_even(longitude * 1e5, 0) / 1e5 AS longitude,
           room.category AS room_type,
           coalesce(beds, 0) AS beds,
           price, minimum_nights, number_of_reviews,
           latest.day AS last_review,
           availability_365,
           CASE WHEN isfinite(price) THEN price END AS price_clean
    FROM listings_summary
    LEFT JOIN parsed_days AS since ON since.text = host_since
    LEFT JOIN parsed_days AS latest ON latest.text = last_review
    LEFT JOIN parsed_labels AS region ON region.text = neighbourhood_group
    LEFT JOIN parsed_labels AS area ON area.text = neighbourhood
    LEFT JOIN parsed_labels AS room ON room.text = room_type
)
