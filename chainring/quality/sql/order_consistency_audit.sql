SELECT store_id, count(*) AS order_rows,
       count(*) FILTER ((order_status BETWEEN 1 AND 4) IS NOT TRUE) AS unknown_status,
       count(*) FILTER (order_status = 4 AND shipped_date IS NULL) AS shipped_without_day,
       count(shipped_date) FILTER (order_status IN (1, 2)) AS open_but_shipped,
       count(shipped_date) FILTER (order_status = 3) AS rejected_but_shipped,
       count(*) FILTER (shipped_date < order_date) AS shipped_before_ordered,
       count(*) FILTER (required_date < order_date) AS promised_before_ordered,
       count(staff_id) FILTER (NOT posted) AS seller_not_of_store
FROM (
    SELECT *,
           EXISTS (FROM raw_staffs WHERE staff_id = o.staff_id AND store_id = o.store_id) AS posted
    FROM typed_orders o
)
GROUP BY ALL
