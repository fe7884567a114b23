-- After any run, the fact's newest update time is the newest of all items known by then.
WITH runs AS (
    SELECT run, (SELECT max(updated_at) FROM $item_states WHERE ifnull(batch_no, 0) < run) AS newest
    FROM (SELECT 0 AS run UNION SELECT batch_no FROM order_item_changes)
), written AS (
    SELECT * FROM $item_states JOIN runs ON ifnull(batch_no, 0) <= run
    WHERE newest IS NULL OR updated_at > newest
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY run DESC, updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
)
SELECT i.id AS order_item_id, order_id, i.created_at::DATE AS sale_date, status AS sale_status,
       i.updated_at AS order_item_updated_at, sale_price, sale_price - unit.cost AS gross_profit,
       brand AS product_brand,
       country AS customer_country, run AS written_by_run
FROM written i
LEFT JOIN inventory_items unit ON unit.id = i.inventory_item_id
LEFT JOIN products ON products.id = i.product_id
LEFT JOIN shop_users ON shop_users.id = i.user_id
