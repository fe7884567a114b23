SELECT table_name, created_at::DATE AS created_date, count(*) AS row_count, count(DISTINCT record_id) AS distinct_keys
FROM $source_rows
WHERE table_name IN ('distribution_centers', 'products') OR created_at < TIMESTAMP '2026-01-01'
GROUP BY ALL
