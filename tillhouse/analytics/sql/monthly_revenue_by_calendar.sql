SELECT if(order_date BETWEEN DATE '2018-01-01' AND DATE '2027-12-30', strftime(order_date, '%Y-%m'), NULL)
           AS year_month,
       sum(total_sale_amount) AS total_revenue, sum(total_profit_amount) AS total_profit
FROM $fact_orders
GROUP BY ALL
ORDER BY year_month NULLS FIRST
