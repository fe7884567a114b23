SELECT o.*, (SELECT sum(sale_price) FROM order_items i WHERE i.order_id = o.order_id) AS revenue FROM shop_orders o
