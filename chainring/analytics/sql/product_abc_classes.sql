SELECT product_id, own::DOUBLE AS revenue, row_number() OVER best_first AS place,
       (sum(own) OVER best_first)::DOUBLE / sum(own) OVER () AS cumulative_share,
       CASE WHEN sum(own) OVER best_first - own < 0.80 * sum(own) OVER () THEN 'A'
            WHEN sum(own) OVER best_first - own < 0.95 * sum(own) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(per_unit) AS own FROM sales GROUP BY ALL HAVING own > 0)
WINDOW best_first AS (ORDER BY own DESC, product_id)
