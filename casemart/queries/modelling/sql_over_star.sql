SELECT ano, mes, nome_orgao, count(*) AS cases,
       count(*) FILTER (
           prompt_safety_issues_clean <> 'none' OR response_safety_issues_clean <> 'none'
       ) AS flagged_cases,
       count(DISTINCT assunto) AS subjects
FROM $published_cases
WHERE tipo_manifestacao = 'Denúncia'
GROUP BY ALL
