SELECT count(*) AS cases, count(DISTINCT tipo_manifestacao) AS types,
       count(DISTINCT nome_orgao) AS agencies
FROM $published_cases
