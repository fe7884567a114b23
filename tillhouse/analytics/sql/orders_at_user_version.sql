SELECT order_id, user_id, o.created_at AS order_created_at, valid_from, valid_to, country, state, city, postal_code
FROM shop_orders o
LEFT JOIN $user_versions v ON v.id = user_id AND o.created_at >= valid_from
       AND o.created_at < ifnull(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY opened DESC) = 1
