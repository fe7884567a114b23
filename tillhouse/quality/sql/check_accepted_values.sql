SELECT *, count(*) AS occurrences FROM $unaccepted_values GROUP BY ALL
