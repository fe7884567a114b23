SELECT table_name, row_count, count(DISTINCT record_id) AS distinct_keys, min(record_id) AS min_key,
       max(record_id) AS max_key, null_cells
FROM (SELECT table_name, row_count, sum(null_count)::BIGINT AS null_cells FROM $source_nulls GROUP BY ALL)
LEFT JOIN $source_rows USING (table_name)
GROUP BY ALL
