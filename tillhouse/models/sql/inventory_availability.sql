SELECT product_id, count(*) - count(sold_at) AS available_quantity, count(sold_at) AS sold_quantity
FROM inventory_items
GROUP BY ALL
