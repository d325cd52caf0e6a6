SELECT CASE grouping(ano, mes, dia, dia_semana)
           WHEN 1 THEN 'day' WHEN 3 THEN 'month' WHEN 7 THEN 'year' WHEN 14 THEN 'weekday'
           ELSE 'all'
       END AS level,
       ano, mes, dia, dia_semana,
       count(*) AS cases, count(DISTINCT ingested_at) AS loads,
       count(DISTINCT nome_orgao) AS agencies
FROM $published_cases
GROUP BY GROUPING SETS ((ano, mes, dia), (ano, mes), (ano), (dia_semana), ())
