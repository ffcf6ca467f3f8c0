SELECT * FROM clean_categories
