SELECT * FROM $dim_type ORDER BY sk_tipo LIMIT 20
