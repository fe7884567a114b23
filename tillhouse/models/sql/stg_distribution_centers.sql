SELECT id AS distribution_center_id, * EXCLUDE (id) FROM distribution_centers WHERE id IS NOT NULL
