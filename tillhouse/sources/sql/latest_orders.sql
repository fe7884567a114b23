SELECT * FROM $order_states
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
