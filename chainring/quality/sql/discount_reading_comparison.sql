SELECT store_id,
       coalesce(sum(per_line), 0)::DOUBLE AS per_line,
       coalesce(sum(per_unit), 0)::DOUBLE AS per_unit,
       coalesce(sum(gross * if(discount BETWEEN 0 AND 1, 1 - discount, NULL)), 0)::DOUBLE
           + coalesce(sum(per_line) FILTER (discount NOT BETWEEN 0 AND 1), 0)::DOUBLE AS as_rate,
       coalesce(sum(gross) FILTER (discount IS NULL), 0)::DOUBLE AS unvalued_gross,
       avg((discount <= 1)::INTEGER) FILTER (discount > 0) AS rate_like_share
FROM sales
GROUP BY store_id
