SELECT * FROM review_figures
