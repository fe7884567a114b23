SELECT order_id, status, created_at, shipped_at, delivered_at, returned_at
FROM shop_orders
WHERE created_at > shipped_at OR shipped_at > delivered_at OR delivered_at > returned_at
   OR CASE status WHEN 'Complete' THEN delivered_at IS NULL WHEN 'Returned' THEN returned_at IS NULL END
