SELECT scd_id AS user_scd_id, v.id AS user_id, valid_from, valid_to, valid_to IS NULL AS is_current,
       first_name, last_name, email, gender, age, country, state, city, postal_code, street_address, latitude,
       longitude,
       traffic_source, created_at AS user_created_at, updated_at AS user_updated_at,
       ifnull(distribution_center_id, -1) AS closest_distribution_center_id,
       ifnull(dc_name, 'Unknown') AS closest_dc_name,
       distance_in_kms AS distance_to_closest_dc_kms, ifnull(total_orders, 0) AS lifetime_orders,
       ifnull(total_items, 0) AS lifetime_items, first_order_at, last_order_at,
       CASE first_order_at < last_order_at WHEN true THEN 'Returning' WHEN false THEN 'New' ELSE 'Never Purchased' END
           AS customer_status,
       last_order_at::DATE - first_order_at::DATE AS days_as_customer
FROM $user_versions v
LEFT JOIN $user_order_stats stats ON stats.user_id = v.id
LEFT JOIN $user_closest_center closest ON closest.user_id = v.id
