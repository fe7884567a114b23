SELECT i.id AS order_item_id, product_id, created_at AS sale_timestamp, sale_price, valid_from, valid_to, brand,
       retail_price, sale_price - retail_price AS discount_amount
FROM order_items i
LEFT JOIN $product_versions v ON v.id = product_id AND created_at >= valid_from
       AND created_at < ifnull(valid_to, 'infinity')
