SELECT order_id, customer_id, order_status, order_date, shipped_date, store_id, staff_id,
       (shipped_date - order_date)::INTEGER AS delivery_span,
       strftime(order_date, '%Y/%m') AS order_compet, change_id
FROM (
    SELECT * FROM typed_orders ANTI JOIN newest_records USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM newest_records
)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  AND store_id IS NOT NULL AND shipped_date IS NOT NULL
