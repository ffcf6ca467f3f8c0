SELECT order_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(gross)::DOUBLE AS gross_value, sum(per_line)::DOUBLE AS order_total,
       count(*) - count(discount) AS unvalued_lines
FROM valued_items
GROUP BY ALL
