SELECT * REPLACE (list_price::DOUBLE AS list_price, discount::DOUBLE AS discount),
       discount::DOUBLE / list_price::DOUBLE * 100 AS discount_percentage
FROM clean_items
