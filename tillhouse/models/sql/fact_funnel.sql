SELECT created_at::DATE AS event_creation_date, traffic_source, browser, count(DISTINCT session_id) AS total_sessions,
       count(DISTINCT session_id) FILTER (event_type = 'product') AS product_count,
       count(DISTINCT session_id) FILTER (event_type = 'cart') AS cart_count,
       count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchase_count,
       round((100 * cart_count / nullif(product_count, 0))::DECIMAL(28, 9), 2)::DOUBLE AS view_to_cart_rate,
       round((100 * purchase_count / nullif(cart_count, 0))::DECIMAL(28, 9), 2)::DOUBLE AS cart_to_purchase_rate,
       round((100 * purchase_count / nullif(product_count, 0))::DECIMAL(28, 9), 2)::DOUBLE AS overall_conversion_rate
FROM web_events
WHERE event_type IN ('product', 'cart', 'purchase')
GROUP BY event_creation_date, traffic_source, browser
