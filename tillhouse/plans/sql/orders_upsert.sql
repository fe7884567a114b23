SELECT * EXCLUDE (change_id, batch_no),
       CASE WHEN change_id IS NULL THEN 'kept' WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'updated'
            ELSE 'inserted' END AS action
FROM $order_states
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC NULLS LAST, change_id DESC) = 1
