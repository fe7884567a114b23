WITH updated AS (
    SELECT * EXCLUDE (change_id, batch_no) FROM $latest_orders WHERE updated_at > TIMESTAMP '2026-01-01'
)
SELECT * FROM shop_orders ANTI JOIN updated USING (order_id)
UNION ALL SELECT * FROM updated
