SELECT sum(quantity)::BIGINT AS total_venda_mes, strftime(order_date, '%Y/%m') AS ano_mes_venda,
       store_id AS loja_codigo, store_name AS Loja
FROM (
    SELECT * FROM typed_orders ANTI JOIN newest_records USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM newest_records
)
JOIN clean_items USING (order_id)
JOIN clean_stores USING (store_id)
WHERE customer_id IS NOT NULL AND shipped_date IS NOT NULL
GROUP BY ALL
