SELECT 'web_events' AS table_name, 'sequence_number' AS column_name, id AS record_id FROM web_events
WHERE sequence_number IS NULL
UNION ALL SELECT 'web_events', 'session_id', id FROM web_events WHERE session_id IS NULL
UNION ALL SELECT 'inventory_items', 'product_id', id FROM inventory_items WHERE product_id IS NULL
UNION ALL SELECT 'order_items', 'order_id', id FROM order_items WHERE order_id IS NULL
UNION ALL SELECT 'order_items', 'user_id', id FROM order_items WHERE user_id IS NULL
UNION ALL SELECT 'order_items', 'product_id', id FROM order_items WHERE product_id IS NULL
UNION ALL SELECT 'products', 'cost', id FROM products WHERE cost IS NULL
UNION ALL SELECT 'shop_orders', 'created_at', order_id FROM shop_orders WHERE created_at IS NULL
UNION ALL SELECT 'shop_orders', 'num_of_item', order_id FROM shop_orders WHERE num_of_item IS NULL
UNION ALL SELECT 'shop_orders', 'returned_at', order_id FROM shop_orders
    WHERE returned_at IS NULL AND status = 'Returned'
UNION ALL SELECT 'shop_orders', 'shipped_at', order_id FROM shop_orders
    WHERE shipped_at IS NULL AND (status = 'Shipped' OR delivered_at IS NOT NULL)
UNION ALL SELECT 'shop_orders', 'delivered_at', order_id FROM shop_orders
    WHERE delivered_at IS NULL AND (status = 'Complete' OR returned_at IS NOT NULL)
