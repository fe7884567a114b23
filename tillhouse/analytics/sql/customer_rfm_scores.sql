WITH customers AS (
    SELECT user_id, DATE '2026-01-01' - max(created_at)::DATE AS recency_days, count(*) AS frequency,
           round(ifnull(sum(revenue), 0)::DECIMAL(28, 9), 2)::DOUBLE AS monetary
    FROM $customer_orders
    WHERE created_at < TIMESTAMP '2026-01-01'
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM customers
