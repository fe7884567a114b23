SELECT * FROM $center_distances
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance_in_kms, distribution_center_id) = 1
