SELECT id AS order_item_id, * EXCLUDE (id) FROM order_items WHERE id IS NOT NULL
