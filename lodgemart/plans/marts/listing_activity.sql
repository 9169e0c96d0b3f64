SELECT * FROM review_figures FULL JOIN calendar_figures USING (listing_id)
