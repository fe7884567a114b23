WITH ends AS (SELECT id, arg_min(e, extracted_at) AS a, arg_max(e, extracted_at) AS z FROM user_extracts e GROUP BY id)
SELECT id, a.first_name, a.last_name, a.email, a.age, a.gender, z.state, z.street_address, z.postal_code, z.city,
       z.country, z.latitude, z.longitude, a.traffic_source, a.created_at, a.updated_at
FROM ends
