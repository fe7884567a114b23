WITH counts(layer, table_name, row_count) AS (
    SELECT 'raw', table_name, row_count FROM $source_profile
    UNION ALL SELECT 'staging', 'stg_' || regexp_replace(table_name, '^(shop|web)_', ''), row_count FROM $source_profile
    UNION ALL SELECT 'snapshots', 'snapshot_products', count(*) FROM products
    UNION ALL SELECT 'snapshots', 'snapshot_users', count(*) FROM shop_users
    UNION ALL SELECT 'intermediate', 'order_items_enriched', count(*) FROM order_items
    UNION ALL SELECT 'intermediate', 'order_lifecycle', count(*) FROM $order_lifecycle
    UNION ALL SELECT 'intermediate', 'user_closest_center', count(*) FROM $user_closest_center
    UNION ALL SELECT 'intermediate', 'inventory_availability', count(*) FROM $inventory_availability
    UNION ALL SELECT 'intermediate', 'user_order_stats', count(*) FROM $user_order_stats
    UNION ALL SELECT 'intermediate', 'cohort_users', count(*) FROM $cohort_users
    UNION ALL SELECT 'marts', 'dim_date', DATE '2027-12-31' - DATE '2018-01-01'
    UNION ALL SELECT 'marts', unnest(['dim_products', 'product_performance']), count(*) FROM products
    UNION ALL SELECT 'marts', 'dim_users', count(*) FROM shop_users
    UNION ALL SELECT 'marts', 'fact_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'marts', 'fact_sales', count(*) FROM order_items
    UNION ALL SELECT 'marts', 'daily_kpis', count(*) FROM $daily_kpis
    UNION ALL SELECT 'marts', 'fact_funnel', count(*) FROM $fact_funnel
    UNION ALL SELECT 'marts', 'cohort_retention', count(*) FROM $cohort_retention
)
SELECT *, row_count > 0 AS has_rows FROM counts
