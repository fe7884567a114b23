WITH days AS (
    SELECT created_at::DATE AS event_date, count(*) AS stored, count(DISTINCT id) AS distinct_events,
           ifnull(event_date BETWEEN DATE '2025-01-15' AND DATE '2025-11-30', false) AS in_window
    FROM web_events
    GROUP BY event_date
)
SELECT event_date, if(in_window, distinct_events, stored) AS row_count, distinct_events, in_window FROM days
