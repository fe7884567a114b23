-- Each CSV record with a map of its readable values and its first fault.
WITH records AS (
    SELECT record_id, table_name, file_name, splits, map(list(column_name), list(readable)) AS cells,
           max(readable) FILTER (place = 1) AS record_key,
           bool_or(column_name = 'updated_at' AND NOT in_header) AS backfills,
           arg_min(column_name, place) FILTER (field IS NOT NULL AND readable IS NULL) AS bad_column
    FROM $csv_values
    GROUP BY ALL
), faults AS (
    SELECT *, CASE WHEN NOT splits THEN 'malformed' WHEN bad_column IS NOT NULL THEN 'bad_value'
                   WHEN record_key IS NULL THEN 'null_key' END AS fault
    FROM records
)
SELECT *,
       CASE WHEN NOT backfills THEN cells['updated_at'] WHEN table_name = 'products' THEN '2026-01-01'
            ELSE cells['created_at'] END::TIMESTAMP AS updated_at,
       ifnull(fault, if(record_id > min(record_id) OVER (PARTITION BY table_name, fault, record_key), 'repeated_key',
           NULL))
           AS reason
FROM faults
