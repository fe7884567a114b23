-- The key and creation time of every row of the seven source tables.
SELECT 'distribution_centers' AS table_name, id AS record_id, NULL::TIMESTAMP AS created_at FROM distribution_centers
UNION ALL SELECT 'products', id, NULL FROM products
UNION ALL SELECT 'shop_users', id, created_at FROM shop_users
UNION ALL SELECT 'shop_orders', order_id, created_at FROM shop_orders
UNION ALL SELECT 'inventory_items', id, created_at FROM inventory_items
UNION ALL SELECT 'order_items', id, created_at FROM order_items
UNION ALL SELECT 'web_events', id, created_at FROM web_events
