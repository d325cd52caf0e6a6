SELECT sk_tipo, sk_orgao, sk_safety, sk_tempo, assunto, quantidade, tipo_manifestacao, nome_orgao
FROM $published_cases
