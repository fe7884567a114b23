SELECT id AS product_id, * EXCLUDE (id, updated_at) FROM products WHERE id IS NOT NULL
