WITH journeys AS (
    SELECT first(created_at::DATE ORDER BY place) AS session_date,
           first(traffic_source ORDER BY place) AS traffic_source,
           string_agg(CASE event_type WHEN 'product' THEN 'v' WHEN 'cart' THEN 'c' WHEN 'purchase' THEN 'p'
                                      ELSE '' END, ''
                      ORDER BY place) AS journey
    FROM $session_events
    GROUP BY session_id
)
SELECT session_date, traffic_source, count(*) AS sessions, count(*) FILTER (journey LIKE '%v%') AS viewed,
       count(*) FILTER (journey LIKE '%v%c%') AS carted, count(*) FILTER (journey LIKE '%v%c%p%') AS purchased,
       100 * purchased / nullif(viewed, 0) AS conversion_pct
FROM journeys
GROUP BY session_date, traffic_source
