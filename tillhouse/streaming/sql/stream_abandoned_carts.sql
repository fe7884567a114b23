SELECT DISTINCT id AS event_id, session_id, user_id, created_at AS cart_at
FROM web_events cart
WHERE event_type = 'cart' AND session_id IS NOT NULL AND created_at IS NOT NULL AND NOT EXISTS (
    FROM web_events later
    WHERE later.event_type = 'purchase' AND later.session_id = cart.session_id
      AND later.created_at BETWEEN cart.created_at AND cart.created_at + INTERVAL 1 HOUR
)
