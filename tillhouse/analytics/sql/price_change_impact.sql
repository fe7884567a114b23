WITH changes AS (
    SELECT id AS product_id, extracted_at AS changed_at,
           lag(retail_price) OVER (PARTITION BY id ORDER BY extracted_at) AS old_price, retail_price AS new_price
    FROM product_extracts
    QUALIFY old_price <> new_price
)
SELECT c.*, count(*) FILTER (created_at < changed_at) AS units_before,
       count(*) FILTER (created_at >= changed_at) AS units_after,
       ifnull(sum(sale_price) FILTER (created_at < changed_at), 0) AS revenue_before,
       ifnull(sum(sale_price) FILTER (created_at >= changed_at), 0) AS revenue_after
FROM changes c
LEFT JOIN (SELECT * FROM order_items WHERE status IS DISTINCT FROM 'Cancelled') i
       ON i.product_id = c.product_id AND created_at >= changed_at - INTERVAL 30 DAY
           AND created_at < changed_at + INTERVAL 30 DAY
GROUP BY ALL
