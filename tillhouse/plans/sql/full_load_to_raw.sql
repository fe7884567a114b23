SELECT * FROM $source_profile
