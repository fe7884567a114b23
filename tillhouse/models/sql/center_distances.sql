-- The distance from every located user to every located center.
SELECT u.id AS user_id, c.id AS distribution_center_id, c.name AS dc_name,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(c.latitude - u.latitude) / 2), 2)
           + cos(radians(u.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - u.longitude) / 2), 2)
       ))) AS distance_in_kms
FROM shop_users u
JOIN distribution_centers c ON u.latitude + u.longitude + c.latitude + c.longitude IS NOT NULL
