SELECT customer_id, min(other) AS person_id, count(*) AS group_size
FROM linked_accounts
GROUP BY ALL
