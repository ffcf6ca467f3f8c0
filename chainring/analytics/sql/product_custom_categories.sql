SELECT products_id, model_year, list_price::DOUBLE AS list_price,
       coalesce(['free', 'clearance', 'premium', 'standard'][rule_no], 'budget') AS custom_category,
       rule_no
FROM (
    SELECT *,
           CASE WHEN list_price = 0 THEN 1
                WHEN model_year < 2021 THEN 2
                WHEN list_price >= 1000 THEN 3
                WHEN list_price >= 100 THEN 4 END AS rule_no
    FROM clean_products
)
