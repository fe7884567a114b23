WITH looks AS (
    SELECT DISTINCT e.id, session_id, p.id AS product_id
    FROM web_events e LEFT JOIN products p ON split_part(uri, '?', 1) = '/product/' || p.id
    WHERE event_type = 'product'
), placed AS (SELECT * FROM $session_events),
carts AS (
    SELECT product_id
    FROM (SELECT * FROM placed WHERE event_type = 'cart') cart
    ASOF JOIN (SELECT looks.*, place FROM looks JOIN placed USING (id)) look
           ON look.session_id = cart.session_id AND look.place < cart.place
), counts AS (
    SELECT p.id AS product_id, (SELECT count(*) FROM looks WHERE product_id = p.id) AS views,
           (SELECT count(DISTINCT session_id) FROM looks WHERE product_id = p.id) AS viewing_sessions,
           (SELECT count(*) FROM carts WHERE product_id = p.id) AS cart_adds,
           (SELECT count(*) FROM order_items WHERE product_id = p.id
               AND status IS DISTINCT FROM 'Cancelled') AS units_ordered
    FROM products p
)
SELECT *, cart_adds / nullif(views, 0) AS cart_adds_per_view FROM counts
