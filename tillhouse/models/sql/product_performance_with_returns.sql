SELECT listed.* REPLACE (
           count(DISTINCT order_id) AS total_orders, count(order_item_id) AS total_units_sold,
           count(DISTINCT user_id) AS unique_customers, ifnull(sum(sale_price), 0) AS total_revenue,
           ifnull(sum(inventory_cost), 0) AS total_cogs,
           ifnull(sum(sale_price - inventory_cost), 0) AS total_gross_profit,
           count(*) FILTER (sale_price < retail_price) AS discounted_sales_count,
           ifnull(sum(sale_price - retail_price) FILTER (sale_price < retail_price), 0) AS total_discount_amount,
           count(*) FILTER (order_item_status = 'Returned') AS returned_units,
           ifnull(round((100 * avg((order_item_status = 'Returned')::INT))::DECIMAL(28, 9), 2), 0)::DOUBLE
               AS return_rate_pct
       )
FROM $product_performance listed
LEFT JOIN $order_items_enriched sold
       ON sold.product_id = listed.product_id AND order_item_status IN ('Complete', 'Returned')
GROUP BY ALL
