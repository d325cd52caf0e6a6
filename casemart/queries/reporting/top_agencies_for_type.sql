WITH named AS (FROM $published_cases WHERE nome_orgao IS NOT NULL),
selections AS (
    SELECT tipo_manifestacao AS selected_type, nome_orgao FROM named WHERE selected_type IS NOT NULL
    UNION ALL
    SELECT NULL, nome_orgao FROM named
)
SELECT selected_type,
       row_number() OVER (PARTITION BY selected_type ORDER BY count(*) DESC, nome_orgao)::INT
           AS position,
       nome_orgao, count(*) AS cases
FROM selections
GROUP BY selected_type, nome_orgao
QUALIFY position <= 10
