SELECT nome_orgao, count(*) AS cases, replace(format('{:,}', count(*)), ',', '.') AS shown
FROM $published_cases
GROUP BY nome_orgao
