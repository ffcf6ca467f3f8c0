SELECT * REPLACE (list_price::DOUBLE AS list_price) FROM clean_products
