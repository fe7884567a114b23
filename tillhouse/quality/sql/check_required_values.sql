SELECT *, count(*) AS occurrences FROM $missing_values GROUP BY ALL
