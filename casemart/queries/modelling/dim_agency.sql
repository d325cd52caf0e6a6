SELECT row_number() OVER (ORDER BY nome_orgao NULLS FIRST)::INT AS sk_orgao, *
FROM (SELECT DISTINCT nome_orgao FROM $trusted_layer)
