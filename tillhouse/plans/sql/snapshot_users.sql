SELECT * EXCLUDE (opened, closed) FROM $user_versions
