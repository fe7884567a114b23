SELECT * FROM shop_orders WHERE order_id IS NOT NULL
