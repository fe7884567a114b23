-- The rows and nulls of every column of the seven source tables.
WITH filled AS (
    SELECT 'distribution_centers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM distribution_centers
    UNION ALL BY NAME SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME SELECT 'shop_users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_users
    UNION ALL BY NAME SELECT 'shop_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME SELECT 'inventory_items' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM inventory_items
    UNION ALL BY NAME SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_items
    UNION ALL BY NAME SELECT 'web_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM web_events
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_count)
