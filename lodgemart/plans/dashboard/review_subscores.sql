SELECT *
FROM (
    SELECT avg(review_scores_accuracy) AS "Accuracy",
           avg(review_scores_cleanliness) AS "Cleanliness",
           avg(review_scores_checkin) AS "Checkin",
           avg(review_scores_communication) AS "Communication",
           avg(review_scores_location) AS "Location",
           avg(review_scores_value) AS "Value"
    FROM valid_listings
) UNPIVOT INCLUDE NULLS (avg_score FOR category IN (COLUMNS(*)))
