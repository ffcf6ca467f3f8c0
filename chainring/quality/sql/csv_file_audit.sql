WITH declared (entity, expected) AS (
    VALUES ('orders', 'order_id,customer_id,order_status,order_date,required_date,shipped_date,'
                      || 'store_id,staff_id'),
           ('order_items', 'order_id,item_id,product_id,quantity,list_price,discount'),
           ('customers', 'customer_id,first_name,last_name,phone,email,street,city,state,zip_code')
),
lines AS (
    SELECT *,
           max(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_name, entity) AS header,
           line_no <> 1 AND NOT regexp_full_match(line_text, ' *') AS is_data,
           len(split(regexp_replace(line_text, '"(\\"|[^"])*("|$)', '', 'g'), ','))
               - len(split(expected, ',')) AS surplus
    FROM csv_lines JOIN declared USING (entity)
)
SELECT file_name, entity, coalesce(header = expected, false) AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (line_no <> 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (is_data AND surplus < 0) AS short_lines,
       count(*) FILTER (is_data AND surplus > 0) AS long_lines,
       count(*) FILTER (is_data AND line_text = header) AS repeated_headers
FROM lines
GROUP BY ALL
