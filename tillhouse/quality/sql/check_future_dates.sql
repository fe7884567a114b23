SELECT replace(table_name, 'shop_', '') AS source_table, record_id, created_at AS timestamp_value
FROM $source_rows
WHERE table_name IN ('shop_orders', 'order_items', 'shop_users') AND created_at > TIMESTAMP '2026-01-01'
