SELECT user_id, count(*) AS total_orders, sum(num_of_item)::BIGINT AS total_items, min(created_at) AS first_order_at,
       max(created_at) AS last_order_at
FROM shop_orders
GROUP BY ALL
