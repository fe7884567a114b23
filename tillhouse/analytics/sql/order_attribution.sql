SELECT order_id, revenue, count(e.id) AS touch_count, first(traffic_source ORDER BY e.created_at, e.id) AS first_source,
       last(traffic_source ORDER BY e.created_at, e.id) AS last_source, max(e.created_at) AS last_touch_at
FROM $priced_orders o
LEFT JOIN (SELECT DISTINCT * FROM web_events WHERE traffic_source IS NOT NULL) e
       ON e.user_id = o.user_id AND e.created_at BETWEEN o.created_at - INTERVAL 7 DAY AND o.created_at
GROUP BY ALL
