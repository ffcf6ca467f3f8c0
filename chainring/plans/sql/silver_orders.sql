SELECT * REPLACE (shipped_date AS required_date) FROM clean_orders
