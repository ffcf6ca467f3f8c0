WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_members a
    JOIN basket_members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
    HAVING count(*) >= 3
),
scores (iteration, n, product_id, neighbours, score) AS (
    SELECT 0, count(*) OVER (), source, count(*), 1 / count(*) OVER () FROM arcs GROUP BY source
    UNION ALL
    SELECT iteration + 1, n, target, count(*), 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores JOIN arcs ON source = product_id
    WHERE iteration < 20
    GROUP BY iteration, n, target
)
SELECT product_id, neighbours, score FROM scores WHERE iteration = 20
