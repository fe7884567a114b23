-- One row per CSV record and column of its table, with the field's text and, if it fits the type, its value.
WITH declared AS (
    SELECT table_name, column_name, ordinal_position AS place, data_type FROM information_schema.columns
    WHERE table_name IN ('distribution_centers', 'products', 'shop_users', 'shop_orders', 'inventory_items',
                         'order_items', 'web_events')
), texts AS (
    SELECT *, list_contains(names, column_name) AS in_header, fields[list_position(names, column_name)] AS field
    FROM $csv_fields JOIN declared USING (table_name)
)
SELECT record_id, table_name, file_name, splits, column_name, place, in_header, field,
       CASE WHEN data_type = 'VARCHAR' THEN field
            WHEN data_type = 'BIGINT' AND regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS BIGINT)::VARCHAR
            WHEN data_type = 'INTEGER' AND regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS INT)::VARCHAR
            WHEN data_type = 'DOUBLE' AND regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(field AS DOUBLE)) THEN field
            WHEN data_type LIKE 'TIMESTAMP%' AND regexp_full_match(field,
                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?( UTC)?')
                 THEN try_cast(replace(field, ' UTC', '') AS TIMESTAMP)::VARCHAR END AS readable
FROM texts
