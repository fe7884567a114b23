SELECT id AS order_item_id, 'order_id' AS column_name, order_id AS missing_value
FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT id, 'product_id', product_id
FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
