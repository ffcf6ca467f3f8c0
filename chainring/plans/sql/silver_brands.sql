SELECT * FROM clean_brands
