WITH ok AS (SELECT order_id, order_details FROM order_snapshot WHERE order_details IS NOT NULL AND json_valid(order_details)),
els AS (
    SELECT order_id, 1 AS shape, i AS pos, json_extract(order_details, '$.items[' || i || ']') AS e
    FROM ok, range(CAST(coalesce(json_array_length(order_details, '$.items'), 0) AS BIGINT)) t(i)
    UNION ALL
    SELECT order_id, 2, i, json_extract(order_details, '$.cart.lines[' || i || ']')
    FROM ok, range(CAST(coalesce(json_array_length(order_details, '$.cart.lines'), 0) AS BIGINT)) t(i)
    UNION ALL
    SELECT order_id, 3, i, json_extract(order_details, '$.line_items[' || i || ']')
    FROM ok, range(CAST(coalesce(json_array_length(order_details, '$.line_items'), 0) AS BIGINT)) t(i)
),
items AS (
    SELECT order_id, shape, pos,
        CASE shape WHEN 1 THEN json_extract_string(e, '$.name') WHEN 2 THEN json_extract_string(e, '$.item_name') ELSE json_extract_string(e, '$.title') END AS name,
        CASE shape WHEN 2 THEN json_extract_string(e, '$.quantity') ELSE json_extract_string(e, '$.qty') END AS qty,
        CASE shape WHEN 1 THEN try_cast(json_extract_string(e, '$.price') AS DECIMAL(38,10))
                   WHEN 2 THEN try_cast(json_extract_string(e, '$.unit_price') AS DECIMAL(38,10))
                   WHEN 3 THEN CASE WHEN lower(json_extract_string(e, '$.price.minor_units')) = 'true'
                                    THEN try_cast(json_extract_string(e, '$.price.amount') AS DECIMAL(38,10)) / 100
                                    ELSE try_cast(json_extract_string(e, '$.price.amount') AS DECIMAL(38,10)) END END AS price,
        CASE shape WHEN 1 THEN json_extract_string(e, '$.mods[*]') WHEN 2 THEN json_extract_string(e, '$.customizations[*].label')
                   ELSE json_extract_string(e, '$.options[*]') END AS options,
        CASE shape WHEN 3 THEN try_cast(json_extract_string(e, '$.discount.amount') AS DECIMAL(38,10)) / 100 END AS discount
    FROM els
)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY shape, pos) AS INTEGER) AS item_index,
    lower(trim(name, ' ')) AS item_name,
    CASE WHEN try_cast(qty AS DECIMAL(38,10)) = floor(try_cast(qty AS DECIMAL(38,10))) THEN try_cast(try_cast(qty AS DECIMAL(38,10)) AS INTEGER) END AS quantity,
    try_cast(price AS DECIMAL(18,4)) AS unit_price, options, try_cast(discount AS DECIMAL(18,4)) AS item_discount
FROM items
