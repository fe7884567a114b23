WITH placed AS (
    SELECT cohort_month, traffic_source, user_id, revenue, date_diff('month', cohort_month, activity_month) AS period
    FROM $customer_orders LEFT JOIN shop_users ON id = user_id
), grid AS (
    SELECT cohort_month, traffic_source, unnest(range(max(period) + 1))::INT AS period_number,
           count(DISTINCT user_id) AS cohort_size
    FROM placed
    GROUP BY cohort_month, traffic_source
)
SELECT grid.*, ifnull(sum(revenue) FILTER (period = period_number), 0) AS period_revenue,
       ifnull(sum(revenue), 0) AS cumulative_revenue, cumulative_revenue / cohort_size AS value_per_user
FROM grid
JOIN placed ON placed.cohort_month = grid.cohort_month
    AND placed.traffic_source IS NOT DISTINCT FROM grid.traffic_source
           AND period <= period_number
GROUP BY grid.cohort_month, grid.traffic_source, period_number, cohort_size
