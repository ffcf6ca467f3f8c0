WITH lines AS (
    SELECT *,
           [if(c LIKE '"%"', c[2:-2], c)
            FOR c IN regexp_extract_all(',' || line_text, ',("(?:\\"|[^"])*"|[^,]*)', 1)] AS cells
    FROM csv_lines
    WHERE entity = 'order_items'
),
named AS (
    SELECT file_name, l.line_no,
           [regexp_replace(lower(c), '[^a-z0-9]', '', 'g') FOR c IN h.cells] AS names,
           [regexp_extract(c, '^[+-]?\d+$') FOR c IN l.cells] AS whole,
           [regexp_extract(c, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') FOR c IN l.cells] AS number
    FROM lines l LEFT JOIN (FROM lines WHERE line_no = 1) h USING (file_name)
    WHERE l.line_text IS DISTINCT FROM h.line_text AND trim(l.line_text, ' ') <> ''
),
placed AS (
    SELECT *, [coalesce(list_position(names, declared[n]),
                        if(list_contains(declared, names[n]), NULL, n)) FOR n IN range(1, 7)] AS place,
           len(list_intersect(declared, coalesce(names, []))) AS matched
    FROM named,
         (SELECT ['orderid', 'itemid', 'productid', 'quantity', 'listprice', 'discount'] AS declared)
)
SELECT file_name, line_no,
       try_cast(whole[place[1]] AS BIGINT) AS order_id,
       try_cast(whole[place[2]] AS INTEGER) AS item_id,
       try_cast(whole[place[3]] AS BIGINT) AS product_id,
       try_cast(whole[place[4]] AS INTEGER) AS quantity,
       try_cast(number[place[5]] AS DECIMAL(18, 2))::DOUBLE AS list_price,
       try_cast(number[place[6]] AS DECIMAL(18, 4))::DOUBLE AS discount,
       CASE matched WHEN 6 THEN 'name' WHEN 0 THEN 'position' ELSE 'both' END AS bound_by
FROM placed
