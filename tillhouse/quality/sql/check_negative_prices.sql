SELECT * FROM (
    SELECT 'order_items' AS source_table, id AS record_id, sale_price AS price_value FROM order_items
    UNION ALL SELECT 'products', id, unnest([cost, retail_price]) FROM products
)
WHERE price_value < 0
