WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT order_id, product_id FROM order_items
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
    )
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.baskets AS orders_a,
           b.baskets AS orders_b
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING pair_orders >= 2
)
SELECT *, pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT order_id) FROM contents) / (orders_a * orders_b) AS lift
FROM pairs
