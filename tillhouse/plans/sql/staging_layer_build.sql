WITH views(table_name, view_name, key_column, column_count) AS (
    VALUES ('distribution_centers', 'stg_distribution_centers', 'distribution_center_id', 4),
           ('products', 'stg_products', 'product_id', 9), ('shop_users', 'stg_users', 'user_id', 16),
           ('shop_orders', 'stg_orders', 'order_id', 10),
           ('inventory_items', 'stg_inventory_items', 'inventory_item_id', 12),
           ('order_items', 'stg_order_items', 'order_item_id', 12), ('web_events', 'stg_events', 'event_id', 13)
)
SELECT view_name, key_column, column_count, count(record_id) AS row_count, count(DISTINCT record_id) AS distinct_keys,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM views LEFT JOIN (SELECT * FROM $source_rows WHERE record_id IS NOT NULL) USING (table_name)
GROUP BY ALL
