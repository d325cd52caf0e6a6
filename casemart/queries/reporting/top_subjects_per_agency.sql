SELECT nome_orgao,
       row_number() OVER (PARTITION BY nome_orgao ORDER BY count(*) DESC, assunto)::INT AS position,
       assunto, count(*) AS cases,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY nome_orgao) AS pct
FROM $published_cases
WHERE nome_orgao IS NOT NULL AND assunto <> ''
GROUP BY nome_orgao, assunto
QUALIFY position <= 5
