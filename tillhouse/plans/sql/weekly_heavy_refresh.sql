WITH present_items AS (SELECT * FROM $latest_items),
merged AS (
    SELECT * FROM present_items
    WHERE (SELECT max(updated_at) FROM order_items) IS NULL OR updated_at > (SELECT max(updated_at) FROM order_items)
), facts AS (
    SELECT 1 AS run_no, status, sale_price FROM order_items
    UNION ALL SELECT 2, status, sale_price FROM merged
    UNION ALL SELECT 2, status, sale_price FROM order_items WHERE id NOT IN (SELECT id FROM merged)
    UNION ALL SELECT 3, status, sale_price FROM present_items
), placed AS (
    SELECT 1 AS run_no, user_id, status, created_at, revenue FROM $priced_orders
    UNION ALL
    SELECT unnest([2, 3]), user_id, status, created_at,
           (SELECT sum(sale_price) FROM present_items i WHERE i.order_id = o.order_id)
    FROM $latest_orders o
), months AS (
    SELECT run_no, revenue, date_trunc('month', created_at) AS month,
           min(month) OVER (PARTITION BY run_no, user_id) AS cohort
    FROM placed
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
), stored AS (
    SELECT run_no, 'fact_sales' AS mart, if(status = 'Cancelled', NULL, sale_price) AS amount FROM facts
    UNION ALL
    SELECT run_no, 'cohort_retention', round(sum(revenue)::DECIMAL(28, 9), 2) FROM months GROUP BY run_no, cohort, month
), expected AS (
    SELECT run_no, unnest(['fact_sales', 'cohort_retention']) AS mart FROM (VALUES (1), (2), (3)) runs(run_no)
)
SELECT run_no, mart, count(stored.mart) AS row_count, ifnull(sum(amount), 0) AS revenue
FROM expected LEFT JOIN stored USING (run_no, mart)
GROUP BY ALL
