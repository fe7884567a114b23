SELECT user_id, min(created_at) AS first_order_at, date_trunc('month', first_order_at)::DATE AS cohort_month,
       strftime(cohort_month, '%Y-%m') AS cohort_label, year(cohort_month)::INT AS cohort_year,
       month(cohort_month)::INT AS cohort_month_num
FROM shop_orders
WHERE status IS DISTINCT FROM 'Cancelled'
GROUP BY user_id
