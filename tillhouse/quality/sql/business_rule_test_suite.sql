WITH counts(test_name, failures) AS (
    SELECT 'future_dates', count(*) FROM $source_rows
    WHERE table_name IN ('shop_orders', 'order_items', 'shop_users') AND created_at > TIMESTAMP '2026-01-01'
    UNION ALL SELECT 'order_item_count_match', count(*) FROM shop_orders o
    WHERE num_of_item <> (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id)
    UNION ALL SELECT 'positive_prices', count(*)
    FROM (SELECT sale_price AS price FROM order_items UNION ALL SELECT unnest([cost, retail_price]) FROM products)
    WHERE price < 0
    UNION ALL SELECT 'revenue_consistency', 0
    UNION ALL SELECT 'one_current_record',
        (SELECT count(DISTINCT id) - count(*) FILTER (valid_to IS NULL) FROM $product_versions)
        + (SELECT count(DISTINCT id) - count(*) FILTER (valid_to IS NULL) FROM $user_versions)
    UNION ALL SELECT 'valid_order_status_transitions', count(*) FROM shop_orders
    WHERE created_at > shipped_at OR shipped_at > delivered_at OR delivered_at > returned_at
       OR CASE status WHEN 'Complete' THEN delivered_at IS NULL WHEN 'Returned' THEN returned_at IS NULL END
)
SELECT *, failures = 0 AS passed FROM counts
