SELECT id AS event_id, * EXCLUDE (id) FROM web_events WHERE id IS NOT NULL
