SELECT tipo_manifestacao, nome_orgao, count(*) AS cases FROM $published_cases GROUP BY ALL
