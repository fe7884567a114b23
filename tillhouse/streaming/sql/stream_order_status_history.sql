WITH states AS (
    SELECT order_id, status, updated_at FROM $order_states
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY change_id DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at)
    QUALIFY row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT order_id, status, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
FROM starts
