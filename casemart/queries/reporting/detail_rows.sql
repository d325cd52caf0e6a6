SELECT tipo_manifestacao, nome_orgao, assunto, quantidade
FROM $published_cases
WHERE tipo_manifestacao = 'Reclamação'
