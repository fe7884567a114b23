SELECT * FROM $broken_references
