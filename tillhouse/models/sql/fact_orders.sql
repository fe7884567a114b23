WITH totals AS (
    SELECT order_id, count(*) AS items, sum(sale_price) AS sales, sum(inventory_cost) AS costs,
           sum(sale_price - inventory_cost) AS profit, avg(sale_price) AS mean_price,
           count(*) FILTER (order_item_status = 'Returned') AS returned,
           count(*) FILTER (order_item_status = 'Cancelled') AS cancelled,
           count(*) FILTER (order_item_status = 'Complete') AS completed
    FROM $order_items_enriched
    GROUP BY ALL
)
SELECT order_id, user_id, status AS order_status, gender AS customer_gender, num_of_item::BIGINT AS order_line_items,
       created_at AS order_created_at, updated_at AS order_updated_at, shipped_at AS order_shipped_at,
       delivered_at AS order_delivered_at, returned_at AS order_returned_at,
       created_at::DATE AS order_date, shipped_at::DATE AS shipped_date, delivered_at::DATE AS delivered_date,
       items AS total_items, sales AS total_sale_amount, costs AS total_cost_amount, profit AS total_profit_amount,
       round((100 * profit / nullif(sales, 0))::DECIMAL(28, 9), 2)::DOUBLE AS profit_margin_pct,
       mean_price AS avg_item_price, returned AS returned_items_count, cancelled AS cancelled_items_count,
       completed AS completed_items_count,
       round((date_sub('second', created_at, shipped_at) / 3600)::DECIMAL(28, 9), 2)::DOUBLE AS hours_to_ship,
       round((date_sub('second', shipped_at, delivered_at) / 3600)::DECIMAL(28, 9), 2)::DOUBLE AS hours_in_transit,
       round((date_sub('second', created_at, delivered_at) / 3600)::DECIMAL(28, 9), 2)::DOUBLE AS hours_to_deliver,
       status IS NOT DISTINCT FROM 'Returned' AS is_returned, status IS NOT DISTINCT FROM 'Cancelled' AS is_cancelled,
       status IS NOT DISTINCT FROM 'Complete' AS is_completed, ifnull(returned, 0) > 0 AS has_returned_items
FROM shop_orders
LEFT JOIN totals USING (order_id)
