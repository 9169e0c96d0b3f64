-- Sums are decimal, so that a mean on a half does not depend on the order of the rows.
SELECT host_type, count(*) AS listings,
       round_even(sum(COLUMNS('avg_')::DECIMAL(38, 9)) / count(COLUMNS('avg_')) * 100, 0) / 100
FROM (
    SELECT if(host_is_superhost = 't', 'Superhost', 'Regular host') AS host_type,
           price_clean AS avg_price, review_scores_rating AS avg_rating,
           number_of_reviews AS avg_reviews, host_tenure_years AS avg_tenure
    FROM valid_listings
    WHERE host_is_superhost IN ('t', 'f')
)
GROUP BY host_type
