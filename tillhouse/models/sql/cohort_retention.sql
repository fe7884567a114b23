WITH counted AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS members FROM $customer_orders
), cells AS (
    SELECT cohort_month, activity_month, members, count(DISTINCT user_id) AS active, ifnull(sum(revenue), 0) AS spent,
           count(*) AS placed
    FROM counted
    GROUP BY ALL
)
SELECT cohort_month, strftime(cohort_month, '%Y-%m') AS cohort_label, year(cohort_month)::INT AS cohort_year,
       month(cohort_month)::INT AS cohort_month_num, activity_month,
       date_diff('month', cohort_month, activity_month)::INT AS period_number, members AS cohort_size,
       active AS retained_users, round((100 * active / members)::DECIMAL(28, 9), 2)::DOUBLE AS retention_rate_pct,
       round(spent::DECIMAL(28, 9), 2)::DOUBLE AS total_revenue,
       round((spent / active)::DECIMAL(28, 9), 2)::DOUBLE AS revenue_per_retained_user,
       round((spent / members)::DECIMAL(28, 9), 2)::DOUBLE AS revenue_per_cohort_user, placed AS total_orders,
       round((placed / active)::DECIMAL(28, 9), 2)::DOUBLE AS orders_per_retained_user
FROM cells
