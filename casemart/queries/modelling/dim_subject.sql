SELECT row_number() OVER (ORDER BY assunto NULLS FIRST) AS sk_assunto, assunto, count(*) AS cases
FROM $trusted_layer
GROUP BY assunto
