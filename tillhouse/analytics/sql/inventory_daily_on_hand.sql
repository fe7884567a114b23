WITH days AS (
    SELECT id AS distribution_center_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS stock_date
    FROM distribution_centers
), units AS (
    SELECT product_distribution_center_id AS center, created_at::DATE AS arrives,
           ifnull(sold_at::DATE, 'infinity') AS leaves, cost
    FROM inventory_items
    WHERE created_at <= ifnull(sold_at, 'infinity')
)
SELECT distribution_center_id, stock_date, count(*) FILTER (arrives = stock_date) AS received_units,
       count(*) FILTER (leaves = stock_date) AS sold_units, count(*) FILTER (leaves > stock_date) AS on_hand_units,
       count(*) FILTER (leaves > stock_date AND stock_date - arrives > 90) AS aged_units,
       ifnull(sum(cost) FILTER (leaves > stock_date), 0) AS on_hand_cost
FROM days LEFT JOIN units ON center = distribution_center_id AND stock_date BETWEEN arrives AND leaves
GROUP BY ALL
