SELECT row_number() OVER (ORDER BY count(*) DESC, tipo_manifestacao)::INT AS position,
       tipo_manifestacao, count(*) AS cases
FROM $published_cases
WHERE tipo_manifestacao IS NOT NULL
GROUP BY tipo_manifestacao
