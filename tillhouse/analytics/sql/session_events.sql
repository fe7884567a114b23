-- Each event of a session once, with its place in the session.
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY sequence_number NULLS LAST, id) AS place
FROM (SELECT DISTINCT * FROM web_events WHERE session_id IS NOT NULL)
