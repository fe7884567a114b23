SELECT * FROM (
    SELECT order_id, status AS status_order, unnest(['created', 'shipped', 'delivered', 'returned']) AS status,
           unnest([created_at, shipped_at, delivered_at, returned_at]) AS status_at, unnest([1, 2, 3, 4]) AS event_seq
    FROM shop_orders
)
WHERE status_at IS NOT NULL
