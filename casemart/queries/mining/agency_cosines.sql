WITH counts AS (FROM $compared_subjects)
SELECT own.nome_orgao, other.nome_orgao AS peer,
       sum(own.cases * other.cases) / sqrt(max(own.squares) * max(other.squares)) AS similarity,
       count(*) AS shared_subjects
FROM counts AS own JOIN counts AS other USING (assunto)
WHERE own.nome_orgao <> other.nome_orgao
GROUP BY ALL
