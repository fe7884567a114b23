WITH dated AS (
    SELECT *, if(order_date BETWEEN DATE '2018-01-01' AND DATE '2027-12-30', order_date, NULL) AS day FROM $fact_orders
)
SELECT order_id, order_date, strftime(day, '%Y-%m') AS year_month, year(day) || '-Q' || quarter(day) AS year_quarter,
       total_sale_amount, total_profit_amount, hours_to_deliver, country AS customer_country, traffic_source,
       order_status
FROM dated LEFT JOIN shop_users ON id = user_id
