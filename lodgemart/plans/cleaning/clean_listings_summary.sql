SELECT * FROM clean_summaries
