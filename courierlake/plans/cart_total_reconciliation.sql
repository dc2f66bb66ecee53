WITH ok AS (SELECT order_id, order_details FROM order_snapshot WHERE order_details IS NOT NULL AND json_valid(order_details)),
els AS (
    SELECT order_id, 1 AS shape, json_extract(order_details, '$.items[' || i || ']') AS e
    FROM ok, range(CAST(coalesce(json_array_length(order_details, '$.items'), 0) AS BIGINT)) t(i)
    UNION ALL
    SELECT order_id, 2, json_extract(order_details, '$.cart.lines[' || i || ']')
    FROM ok, range(CAST(coalesce(json_array_length(order_details, '$.cart.lines'), 0) AS BIGINT)) t(i)
    UNION ALL
    SELECT order_id, 3, json_extract(order_details, '$.line_items[' || i || ']')
    FROM ok, range(CAST(coalesce(json_array_length(order_details, '$.line_items'), 0) AS BIGINT)) t(i)
),
items AS (
    SELECT order_id,
        CASE shape WHEN 2 THEN json_extract_string(e, '$.quantity') ELSE json_extract_string(e, '$.qty') END AS qty_t,
        try_cast(CASE shape WHEN 1 THEN try_cast(json_extract_string(e, '$.price') AS DECIMAL(38,10))
                   WHEN 2 THEN try_cast(json_extract_string(e, '$.unit_price') AS DECIMAL(38,10))
                   WHEN 3 THEN CASE WHEN lower(json_extract_string(e, '$.price.minor_units')) = 'true'
                                    THEN try_cast(json_extract_string(e, '$.price.amount') AS DECIMAL(38,10)) / 100
                                    ELSE try_cast(json_extract_string(e, '$.price.amount') AS DECIMAL(38,10)) END END AS DECIMAL(18,4)) AS price,
        try_cast(CASE shape WHEN 3 THEN try_cast(json_extract_string(e, '$.discount.amount') AS DECIMAL(38,10)) / 100 END AS DECIMAL(18,4)) AS discount
    FROM els
),
typed AS (
    SELECT order_id, price, discount,
        CASE WHEN try_cast(qty_t AS DECIMAL(38,10)) = floor(try_cast(qty_t AS DECIMAL(38,10))) THEN try_cast(try_cast(qty_t AS DECIMAL(38,10)) AS INTEGER) END AS qty
    FROM items
),
per AS (
    SELECT order_id, count(*) AS items, count(*) FILTER (WHERE qty IS NULL OR price IS NULL) AS unreadable_items,
        sum(CASE WHEN qty IS NOT NULL AND price IS NOT NULL THEN qty * price - coalesce(discount, 0) END) AS cart_total
    FROM typed GROUP BY order_id
)
SELECT p.order_id, p.items, p.unreadable_items, CAST(p.cart_total AS DECIMAL(18,4)) AS cart_total, o.subtotal_amount,
    CAST(o.subtotal_amount - p.cart_total AS DECIMAL(18,4)) AS difference,
    abs(CAST(o.subtotal_amount - p.cart_total AS DECIMAL(18,4))) <= 0.01 AS is_consistent
FROM per p JOIN order_snapshot o ON o.order_id = p.order_id
