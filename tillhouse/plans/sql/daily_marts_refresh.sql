WITH totals(mart, row_count, total) AS (
    SELECT 'dim_date', count(*), count(*) FILTER (isodow(day) > 5)::DOUBLE
    FROM generate_series(DATE '2018-01-01', DATE '2027-12-30', INTERVAL 1 DAY) days(day)
    UNION ALL SELECT 'dim_products', count(*), sum(current_stock) FROM $product_performance
    UNION ALL SELECT 'dim_users', count(*), sum(total_orders) FROM shop_users LEFT JOIN $user_order_stats
        ON user_id = id
    UNION ALL SELECT 'fact_orders', count(*), sum(revenue) FROM $priced_orders
    UNION ALL SELECT 'daily_kpis', count(*), sum(total_units_sold) FROM $daily_kpis
    UNION ALL SELECT 'fact_funnel', count(*), sum(total_sessions) FROM $fact_funnel
    UNION ALL SELECT 'product_performance', count(*), sum(total_revenue) FROM $product_performance
)
SELECT mart, row_count, ifnull(total, 0)::DOUBLE AS control_total FROM totals
