WITH months AS (
    SELECT date_trunc('month', created_at)::DATE AS sale_month, sum(revenue) AS revenue, count(*) AS orders
    FROM $priced_orders
    GROUP BY ALL
)
SELECT m.sale_month, m.revenue,
       round((100 * m.revenue / nullif(earlier.revenue, 0) - 100)::DECIMAL(28, 9), 2)::DOUBLE AS revenue_growth_pct,
       m.orders, round((100 * m.orders / earlier.orders - 100)::DECIMAL(28, 9), 2)::DOUBLE AS orders_growth_pct
FROM (SELECT *, (SELECT max(sale_month) FROM months WHERE sale_month < own.sale_month) AS month_before
      FROM months own) m
LEFT JOIN months earlier ON earlier.sale_month = m.month_before
ORDER BY m.sale_month DESC NULLS LAST
