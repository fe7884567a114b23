SELECT product_id, category, count(*) AS delivered_units, count(*) FILTER (status = 'Returned') AS returned_units,
       ifnull(sum(sale_price) FILTER (status = 'Returned'), 0) AS returned_revenue,
       100 * returned_units / delivered_units AS return_rate_pct,
       100 * sum(returned_units) OVER peers / sum(delivered_units) OVER peers AS category_return_rate_pct,
       rank() OVER (peers ORDER BY returned_units DESC) AS rank_in_category
FROM order_items JOIN products ON products.id = product_id
WHERE status IN ('Complete', 'Returned')
GROUP BY product_id, category
WINDOW peers AS (PARTITION BY category)
