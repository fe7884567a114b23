SELECT order_id, num_of_item::BIGINT AS declared_item_count, count(id) AS actual_item_count,
       num_of_item - count(id) AS discrepancy
FROM shop_orders LEFT JOIN order_items USING (order_id)
GROUP BY order_id, num_of_item
HAVING discrepancy <> 0
