SELECT nome_orgao,
       count(*) FILTER (tipo_manifestacao = 'Denúncia') AS denuncia,
       count(*) FILTER (tipo_manifestacao = 'Elogio') AS elogio,
       count(*) FILTER (tipo_manifestacao = 'Reclamação') AS reclamacao,
       count(*) FILTER (tipo_manifestacao = 'Solicitação') AS solicitacao,
       count(*) FILTER (tipo_manifestacao = 'Sugestão') AS sugestao,
       count(tipo_manifestacao) - denuncia - elogio - reclamacao - solicitacao - sugestao AS other,
       count(*) - count(tipo_manifestacao) AS untyped,
       count(*) AS total
FROM $published_cases
WHERE nome_orgao IS NOT NULL
GROUP BY nome_orgao
