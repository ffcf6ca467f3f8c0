WITH inactive AS (
    SELECT customer_id, true AS gone
    FROM (
        SELECT customer_id, order_date FROM typed_orders
        UNION ALL
        SELECT customer_id, order_date FROM records
    )
    GROUP BY customer_id
    HAVING count(order_date) = count(*) AND max(order_date) < '2023-01-01'
),
layers AS (
    SELECT 'bronze' AS layer, * EXCLUDE (zip_code) FROM raw_customers
    UNION ALL
    SELECT 'silver', * EXCLUDE (zip_code) FROM clean_customers
)
SELECT layer, customer_id,
       if(gone AND first_name <> '', 'erased', nullif(first_name, '')) AS first_name,
       if(gone AND last_name <> '', 'erased', nullif(last_name, '')) AS last_name,
       if(gone AND phone <> '', 'erased', nullif(phone, '')) AS phone,
       if(gone AND email <> '', 'erased', nullif(email, '')) AS email,
       if(gone AND street <> '', 'erased', nullif(street, '')) AS street,
       nullif(city, '') AS city, nullif(state, '') AS state
FROM layers LEFT JOIN inactive USING (customer_id)
