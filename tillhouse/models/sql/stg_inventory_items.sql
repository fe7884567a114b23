SELECT id AS inventory_item_id, * EXCLUDE (id) FROM inventory_items WHERE id IS NOT NULL
