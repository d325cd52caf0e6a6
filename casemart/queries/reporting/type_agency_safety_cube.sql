SELECT grouping(tipo_manifestacao, nome_orgao, prompt_safety_issues_clean)::INT AS rolled_up,
       tipo_manifestacao, nome_orgao, prompt_safety_issues_clean,
       count(*) AS cases, count(DISTINCT assunto) AS subjects
FROM $published_cases
GROUP BY CUBE (tipo_manifestacao, nome_orgao, prompt_safety_issues_clean)
