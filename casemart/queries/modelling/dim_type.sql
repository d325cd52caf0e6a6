SELECT row_number() OVER (ORDER BY tipo_manifestacao NULLS FIRST)::INT AS sk_tipo, *
FROM (SELECT DISTINCT tipo_manifestacao FROM $trusted_layer)
