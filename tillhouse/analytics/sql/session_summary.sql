SELECT session_id, first(user_id ORDER BY place) FILTER (user_id IS NOT NULL) AS user_id,
       first(traffic_source ORDER BY place) AS traffic_source, first(browser ORDER BY place) AS browser,
       first(uri ORDER BY place) AS landing_uri, last(event_type ORDER BY place) AS exit_event_type,
       min(created_at) AS started_at, max(created_at) AS ended_at,
       date_sub('second', started_at, ended_at) AS duration_seconds,
       count(*) AS event_count, count(*) FILTER (event_type = 'product') AS product_views,
       count(*) FILTER (event_type = 'cart') > 0 AS has_cart,
       count(*) FILTER (event_type = 'purchase') > 0 AS has_purchase
FROM $session_events
GROUP BY session_id
