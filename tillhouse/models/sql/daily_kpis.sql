WITH days AS (
    SELECT order_date AS date, count(*) AS total_orders, count(DISTINCT user_id) AS unique_customers,
           sum(total_sale_amount) AS total_revenue, sum(total_cost_amount) AS total_cost,
           sum(total_profit_amount) AS total_profit, sum(returned_items_count)::BIGINT AS total_returned_items
    FROM $fact_orders
    GROUP BY ALL
)
SELECT *, nullif((SELECT count(*) FROM order_items WHERE created_at::DATE = days.date), 0) AS total_units_sold,
       round((total_revenue / total_orders)::DECIMAL(28, 9), 2)::DOUBLE AS avg_order_value,
       round((100 * total_profit / nullif(total_revenue, 0))::DECIMAL(28, 9), 2)::DOUBLE AS profit_margin_pct
FROM days
