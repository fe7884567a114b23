SELECT 'shop_orders' AS table_name, 'status' AS column_name, status AS bad_value FROM shop_orders
    WHERE status NOT IN ('Processing', 'Cancelled', 'Shipped', 'Complete', 'Returned')
UNION ALL SELECT 'web_events', 'traffic_source', traffic_source FROM web_events
    WHERE traffic_source NOT IN ('Adwords', 'Organic', 'Facebook', 'Email', 'YouTube')
UNION ALL SELECT 'web_events', 'event_type', event_type FROM web_events
    WHERE event_type NOT IN ('cancel', 'cart', 'department', 'home', 'purchase', 'product')
