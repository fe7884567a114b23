WITH headers AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
), items AS (
    SELECT * FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
        AND order_id IS NOT NULL
)
SELECT order_id, max(num_of_item)::BIGINT AS declared_items, count(id) AS seen_items,
       ifnull(sum(sale_price), 0) AS item_revenue,
       CASE WHEN count(headers.change_id) = 0 THEN 'no_header' WHEN seen_items = 0 THEN 'no_items'
            WHEN seen_items = declared_items THEN 'complete' ELSE 'mismatch' END AS match_state
FROM headers FULL JOIN items USING (order_id)
GROUP BY order_id
