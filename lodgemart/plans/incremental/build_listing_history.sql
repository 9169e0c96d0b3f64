WITH chosen AS (
    SELECT id, ingested_at,
           struct_pack(name, host_id, neighbourhood_cleansed, room_type, price_clean,
                       review_scores_rating, number_of_reviews, flag_invalid) AS tracked
    FROM clean_listings
    QUALIFY row_number() OVER (
        PARTITION BY id, ingested_at
        ORDER BY name, host_id, neighbourhood_cleansed, room_type, price_clean,
                 review_scores_rating, number_of_reviews, flag_invalid
    ) = 1
), changes AS (
    SELECT * FROM chosen
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY ingested_at)
)
SELECT id, (row_number() OVER by_time)::INT AS version, tracked.*,
       ingested_at AS valid_from, lead(ingested_at) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY id ORDER BY ingested_at)
