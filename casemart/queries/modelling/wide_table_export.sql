SELECT ano, mes, dia, dia_semana, ingested_at, tipo_manifestacao, nome_orgao,
       prompt_safety_issues_clean, response_safety_issues_clean, assunto, quantidade
FROM $published_cases
