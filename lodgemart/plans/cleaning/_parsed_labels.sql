-- Every category or place text, stripped, in lower case and with its runs of letters capitalised.
SELECT text,
       lower(stripped) AS category,
       coalesce(array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(stripped, '\pL+|\PL+')],
           ''
       ), '') AS place
FROM (
    SELECT text, regexp_replace(text, '^[\pZ\s\v\x85]+|[\pZ\s\v\x85]+$', '', 'g') AS stripped
    FROM (
        SELECT unnest([neighbourhood_cleansed, room_type, property_type, bathrooms_text]) AS text
        FROM listings_detailed
        UNION SELECT unnest([neighbourhood, neighbourhood_group, room_type]) FROM listings_summary
        UNION SELECT unnest([neighbourhood, neighbourhood_group]) FROM neighbourhoods
        UNION SELECT try(properties ->> 'neighbourhood') FROM neighbourhoods_geo
    )
    WHERE text IS NOT NULL
)
