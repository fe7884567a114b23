-- Each CSV record with its header's names and its own fields, unquoted, and with empty fields as null.
WITH split AS (
    SELECT *, list_transform([header_line, record_line], lambda line:
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
            list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                           lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''))
        END) AS lines
    FROM csv_records
)
SELECT record_id, table_name, file_name, lines[2] AS fields,
       list_transform(lines[1], lambda name: if(name = 'num_of_items', 'num_of_item', name)) AS names,
       ifnull(len(lines[1]) = len(lines[2]), false) AS splits
FROM split
