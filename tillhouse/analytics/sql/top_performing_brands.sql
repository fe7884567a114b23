SELECT brand AS product_brand, sum(sale_price) AS total_revenue, sum(sale_price - inventory_cost) AS total_profit,
       count(*) AS units_sold,
       round((100 * total_profit / nullif(total_revenue, 0))::DECIMAL(28, 9), 2)::DOUBLE AS profit_margin_pct
FROM $order_items_enriched LEFT JOIN products ON id = product_id
WHERE order_item_status = 'Complete'
GROUP BY brand
ORDER BY round(total_revenue::DECIMAL(28, 9), 2) DESC NULLS LAST, brand NULLS LAST
LIMIT 10
