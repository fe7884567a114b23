SELECT p.id AS product_id, p.name AS product_name, sku, brand, category, department, cost AS product_cost, retail_price,
       ifnull(available_quantity, 0) AS current_stock, ifnull(sold_quantity, 0) AS lifetime_sold_quantity,
       if(available_quantity >= 10, 'In Stock',
           if(available_quantity > 0, 'Low Stock', 'Out of Stock')) AS stock_status,
       count(DISTINCT order_id) AS total_orders, count(order_item_id) AS total_units_sold,
       count(DISTINCT user_id) AS unique_customers, ifnull(sum(sale_price), 0) AS total_revenue,
       ifnull(sum(inventory_cost), 0) AS total_cogs, ifnull(sum(sale_price - inventory_cost), 0) AS total_gross_profit,
       count(*) FILTER (sale_price < retail_price) AS discounted_sales_count,
       ifnull(sum(sale_price - retail_price) FILTER (sale_price < retail_price), 0) AS total_discount_amount,
       0::BIGINT AS returned_units, 0::DOUBLE AS return_rate_pct, distribution_center_id,
       c.name AS distribution_center_name
FROM products p
LEFT JOIN distribution_centers c ON c.id = p.distribution_center_id
LEFT JOIN $inventory_availability stock ON stock.product_id = p.id
LEFT JOIN $order_items_enriched sold ON sold.product_id = p.id AND order_item_status = 'Complete'
GROUP BY ALL
