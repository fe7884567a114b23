SELECT date_trunc('month', order_item_created_at)::DATE AS sale_month, category, country,
       grouping(sale_month) = 1 AS all_months, grouping(category) = 1 AS all_categories,
       grouping(country) = 1 AS all_countries,
       count(*) AS units, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
       sum(sale_price) AS revenue, sum(sale_price - inventory_cost) AS profit
FROM $order_items_enriched
LEFT JOIN products ON products.id = product_id
LEFT JOIN shop_users ON shop_users.id = user_id
WHERE order_item_status = 'Complete'
GROUP BY CUBE (sale_month, category, country)
HAVING units > 0
