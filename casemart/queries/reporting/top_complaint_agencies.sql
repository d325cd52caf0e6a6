SELECT row_number() OVER (ORDER BY count(*) DESC, nome_orgao)::INT AS position,
       nome_orgao, count(*) AS complaints
FROM $trusted_layer
WHERE tipo_manifestacao = 'Reclamação' AND nome_orgao IS NOT NULL
GROUP BY nome_orgao
QUALIFY position <= 10
