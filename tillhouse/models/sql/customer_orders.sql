SELECT *, date_trunc('month', created_at)::DATE AS activity_month,
       min(activity_month) OVER (PARTITION BY user_id) AS cohort_month
FROM $priced_orders
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
