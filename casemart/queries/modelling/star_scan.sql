SELECT sk_tipo, tipo_manifestacao, sk_orgao, nome_orgao,
       sk_safety, prompt_safety_issues_clean, response_safety_issues_clean,
       sk_tempo, ingested_at, assunto, quantidade
FROM $published_cases
