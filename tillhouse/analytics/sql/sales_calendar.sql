SELECT calendar.*, ifnull(total_orders, 0) AS total_orders, ifnull(unique_customers, 0) AS unique_customers,
       ifnull(total_revenue, 0) AS total_revenue, ifnull(total_profit, 0) AS total_profit
FROM $dim_date calendar LEFT JOIN $daily_kpis ON date = date_day
