WITH routes AS (
    SELECT *, distance_in_kms = min(distance_in_kms) OVER (PARTITION BY user_id) AS is_closest FROM $center_distances
), shipments AS (
    SELECT product_distribution_center_id AS distribution_center_id, user_id,
           date_trunc('month', order_item_created_at)::DATE AS sale_month,
           date_diff('microsecond', order_item_created_at, order_item_delivered_at) / 3600e6 AS hours
    FROM $order_items_enriched
    WHERE hours >= 0 AND product_distribution_center_id IN (SELECT id FROM distribution_centers)
)
SELECT distribution_center_id, sale_month, count(*) AS delivered_items,
       list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours,
       count(distance_in_kms) AS located_items, avg(distance_in_kms) AS avg_distance_km,
       count(*) FILTER (is_closest) AS closest_items
FROM shipments LEFT JOIN routes USING (user_id, distribution_center_id)
GROUP BY ALL
