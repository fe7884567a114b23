SELECT date_trunc('hour', created_at) AS hour_start, traffic_source, count(DISTINCT session_id) AS total_sessions,
       count(DISTINCT session_id) FILTER (event_type = 'product') AS product_count,
       count(DISTINCT session_id) FILTER (event_type = 'cart') AS cart_count,
       count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchase_count
FROM web_events
WHERE event_type IN ('product', 'cart', 'purchase') AND created_at IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
