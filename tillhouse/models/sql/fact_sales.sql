WITH customers AS (
    SELECT *, (SELECT count(DISTINCT o.created_at) FROM shop_orders o WHERE o.user_id = u.id) AS moments
    FROM shop_users u
)
SELECT i.id AS order_item_id, order_id, user_id, i.product_id, inventory_item_id,
       i.created_at::DATE AS sale_date, shipped_at::DATE AS shipped_date, delivered_at::DATE AS delivered_date,
       i.created_at AS sale_timestamp, i.updated_at AS order_item_updated_at, shipped_at AS order_item_shipped_at,
       delivered_at AS order_item_delivered_at, returned_at AS order_item_returned_at, status AS sale_status,
       sale_price, unit.cost AS cost_of_goods_sold, sale_price - unit.cost AS gross_profit,
       round((100 * gross_profit / nullif(sale_price, 0))::DECIMAL(28, 9), 2)::DOUBLE AS gross_margin_pct,
       listed.name AS product_name, brand AS product_brand, category AS product_category,
       department AS product_department, retail_price AS product_retail_price,
       sale_price - retail_price AS discount_amount,
       if(retail_price > 0, round((-100 * discount_amount / retail_price)::DECIMAL(28, 9), 2),
           0)::DOUBLE AS discount_pct,
       CASE WHEN moments > 1 THEN 'Returning' WHEN moments = 1 THEN 'New' WHEN moments = 0 THEN 'Never Purchased' END
           AS customer_status,
       traffic_source AS customer_traffic_source, state AS customer_state, country AS customer_country,
       product_distribution_center_id AS distribution_center_id, center.name AS distribution_center_name,
       unit.created_at AS inventory_created_at, sold_at AS inventory_sold_at,
       sold_at::DATE - unit.created_at::DATE AS days_in_inventory,
       date_sub('hour', i.created_at, shipped_at) AS hours_to_ship,
       date_sub('hour', shipped_at, delivered_at) AS hours_in_transit,
       date_sub('hour', i.created_at, delivered_at) AS hours_to_deliver,
       status IS NOT DISTINCT FROM 'Returned' AS is_returned, status IS NOT DISTINCT FROM 'Cancelled' AS is_cancelled,
       status IS NOT DISTINCT FROM 'Complete' AS is_completed, ifnull(discount_amount, 0) < 0 AS is_discounted
FROM order_items i
LEFT JOIN inventory_items unit ON unit.id = i.inventory_item_id
LEFT JOIN products listed ON listed.id = i.product_id
LEFT JOIN distribution_centers center ON center.id = listed.distribution_center_id
LEFT JOIN customers ON customers.id = i.user_id
