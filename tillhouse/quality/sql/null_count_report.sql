SELECT *, null_count > 0 AS has_nulls FROM $source_nulls
