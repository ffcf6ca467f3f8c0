SELECT category_id, year,
       m[1] AS m01, m[2] AS m02, m[3] AS m03, m[4] AS m04, m[5] AS m05, m[6] AS m06,
       m[7] AS m07, m[8] AS m08, m[9] AS m09, m[10] AS m10, m[11] AS m11, m[12] AS m12,
       list_position(m, list_max(m))::INTEGER AS peak_month, list_max(m) / list_sum(m) AS peak_share
FROM (
    SELECT category_id, year, list(units ORDER BY month) AS m
    FROM (
        SELECT category_id, year(order_date)::INTEGER AS year, month,
               sum(if(month(order_date) = month, quantity, 0))::BIGINT AS units
        FROM (SELECT *, unnest(range(1, 13)) AS month FROM category_sales)
        GROUP BY 1, 2, 3
    )
    GROUP BY ALL
)
