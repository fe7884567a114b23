SELECT day::DATE AS kpi_date,
       count(order_id) FILTER (created_at >= day - INTERVAL 6 DAY) AS orders_7d, count(order_id) AS orders_28d,
       count(DISTINCT user_id) FILTER (created_at >= day - INTERVAL 6 DAY) AS customers_7d,
       count(DISTINCT user_id) AS customers_28d,
       ifnull(sum(revenue) FILTER (created_at >= day - INTERVAL 6 DAY), 0) AS revenue_7d,
       ifnull(sum(revenue), 0) AS revenue_28d
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) days(day)
LEFT JOIN $priced_orders ON created_at >= day - INTERVAL 27 DAY AND created_at < day + INTERVAL 1 DAY
GROUP BY day
