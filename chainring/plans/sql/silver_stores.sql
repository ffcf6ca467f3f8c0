SELECT * FROM clean_stores
