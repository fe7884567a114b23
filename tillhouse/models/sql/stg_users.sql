SELECT id AS user_id, * EXCLUDE (id) FROM shop_users WHERE id IS NOT NULL
