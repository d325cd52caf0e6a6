WITH labelled AS (SELECT *, [assunto, nome_orgao, tipo_manifestacao] AS sent FROM raw_cases),
cells AS (
    SELECT unnest(['assunto', 'nome_orgao', 'tipo_manifestacao']) AS column_name,
           unnest([assunto, nome_orgao, tipo_manifestacao]) AS cleaned_value,
           unnest(sent) AS spelling
    FROM $cleaned_rows
)
SELECT column_name, cleaned_value, count(*) AS row_count,
       count(*) FILTER (spelling <> cleaned_value) AS changed_rows,
       count(DISTINCT spelling) AS spellings
FROM cells
GROUP BY ALL
HAVING changed_rows > 0
