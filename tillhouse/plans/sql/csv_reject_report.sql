SELECT record_id, table_name, file_name, reason, if(reason = 'bad_value', bad_column, NULL) AS column_name
FROM $csv_rows
WHERE reason IS NOT NULL
