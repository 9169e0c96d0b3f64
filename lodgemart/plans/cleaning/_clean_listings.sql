SELECT *,
       coalesce(price_clean < 0 OR latitude NOT BETWEEN 46 AND 47
                OR longitude NOT BETWEEN 6 AND 7.5, false) AS flag_invalid
FROM (
    SELECT raw.* REPLACE (
               since.day AS host_since,
               scraped.day AS calendar_last_scraped,
               earliest.day AS first_review,
               latest.day AS last_review,
               neighbourhood.place AS neighbourhood_cleansed,
               property.category AS property_type,
               room.category AS room_type,
               bathrooms.category AS bathrooms_text,
               coalesce(bedrooms, 0) AS bedrooms,
               coalesce(beds, 0) AS beds,
               round_even(latitude * 1e5, 0) / 1e5 AS latitude,
               round_even(longitude * 1e5, 0) / 1e5 AS longitude
           ),
           nightly.amount AS price_clean
    FROM listings_detailed AS raw
    LEFT JOIN parsed_days AS since ON since.text = host_since
    LEFT JOIN parsed_days AS scraped ON scraped.text = calendar_last_scraped
    LEFT JOIN parsed_days AS earliest ON earliest.text = first_review
    LEFT JOIN parsed_days AS latest ON latest.text = last_review
    LEFT JOIN parsed_labels AS neighbourhood ON neighbourhood.text = neighbourhood_cleansed
    LEFT JOIN parsed_labels AS property ON property.text = property_type
    LEFT JOIN parsed_labels AS room ON room.text = room_type
    LEFT JOIN parsed_labels AS bathrooms ON bathrooms.text = bathrooms_text
    LEFT JOIN parsed_prices AS nightly ON nightly.text = price
)
