-- After any run, the fact's newest update time is the newest of all orders known by then.
WITH runs AS (
    SELECT run, (SELECT max(updated_at) FROM $order_states WHERE ifnull(batch_no, 0) < run) AS newest
    FROM (SELECT 0 AS run UNION SELECT batch_no FROM order_changes UNION SELECT batch_no FROM order_item_changes)
), written AS (
    SELECT * FROM $order_states JOIN runs ON ifnull(batch_no, 0) <= run
    WHERE newest IS NULL OR updated_at > newest
    QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY run DESC, updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
), known_items AS (
    SELECT * FROM $item_states JOIN runs ON ifnull(batch_no, 0) <= run
    QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
)
SELECT o.order_id, o.user_id, o.status AS order_status, o.updated_at AS order_updated_at,
       nullif(count(i.id), 0) AS total_items,
       sum(sale_price) AS total_sale_amount, sum(sale_price - cost) AS total_profit_amount, o.run AS written_by_run
FROM written o
LEFT JOIN known_items i ON i.order_id = o.order_id AND i.run = o.run
LEFT JOIN inventory_items unit ON unit.id = i.inventory_item_id
GROUP BY ALL
