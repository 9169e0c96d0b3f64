-- Sums are decimal, so that a mean on a half does not depend on the order of the rows.
SELECT neighbourhood, region, count(*) AS listings,
       round_even(sum(price_clean::DECIMAL(38, 9)) / count(price_clean), 0) AS avg_price,
       round_even(sum(review_scores_rating::DECIMAL(38, 9)) / count(review_scores_rating) * 100, 0)
           / 100 AS avg_rating,
       round_even(count(*) FILTER (host_is_superhost = 't') / count(*) * 100, 0) AS superhost_pct
FROM valid_listings
GROUP BY ALL
