WITH keys(table_name, column_name) AS (
    VALUES ('distribution_centers', 'id'), ('products', 'id'), ('shop_users', 'id'), ('shop_orders', 'order_id'),
           ('inventory_items', 'id'), ('order_items', 'id'), ('web_events', 'id')
), tests AS (
    SELECT *, unnest(['unique', 'not_null']) AS test_name FROM keys
    UNION ALL SELECT 'web_events', unnest(['sequence_number', 'session_id']), 'not_null'
    UNION ALL SELECT 'inventory_items', 'product_id', 'not_null'
    UNION ALL SELECT 'order_items', unnest(['order_id', 'user_id', 'product_id']), 'not_null'
    UNION ALL SELECT 'products', 'cost', 'not_null'
    UNION ALL SELECT 'shop_orders', unnest(['created_at', 'num_of_item', 'returned_at', 'shipped_at', 'delivered_at']),
        'not_null'
    UNION ALL SELECT 'shop_orders', 'status', 'accepted_values'
    UNION ALL SELECT 'web_events', unnest(['traffic_source', 'event_type']), 'accepted_values'
    UNION ALL SELECT 'order_items', unnest(['order_id', 'product_id']), 'relationships'
), failing AS (
    SELECT table_name, column_name, 'unique' AS test_name FROM $source_rows JOIN keys USING (table_name)
    GROUP BY table_name, column_name, record_id HAVING count(record_id) > 1
    UNION ALL SELECT table_name, column_name, 'not_null' FROM $source_rows JOIN keys USING (table_name)
        WHERE record_id IS NULL
    UNION ALL SELECT table_name, column_name, 'not_null' FROM $missing_values
    UNION ALL SELECT table_name, column_name, 'accepted_values' FROM (SELECT DISTINCT * FROM $unaccepted_values)
    UNION ALL SELECT 'order_items', column_name, 'relationships' FROM $broken_references
)
SELECT tests.*, count(failing.test_name) AS failures, count(failing.test_name) = 0 AS passed
FROM tests LEFT JOIN failing USING (table_name, column_name, test_name)
GROUP BY ALL
