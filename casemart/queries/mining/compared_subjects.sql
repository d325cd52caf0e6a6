-- The subject counts of the agencies that have enough cases to be compared.
SELECT nome_orgao, assunto, count(*) AS cases,
       sum(count(*)) OVER agency AS total, sum(count(*) * count(*)) OVER agency AS squares
FROM $published_cases
WHERE nome_orgao <> '' AND assunto <> ''
GROUP BY nome_orgao, assunto
WINDOW agency AS (PARTITION BY nome_orgao)
QUALIFY total >= 20
