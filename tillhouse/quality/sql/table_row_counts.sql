SELECT table_name, row_count, row_count >= 1 AS has_enough_rows FROM $source_profile
