SELECT * FROM clean_stocks
