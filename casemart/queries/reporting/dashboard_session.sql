WITH selected AS (
    SELECT step, selected_type, cases.*
    FROM (VALUES (1, 'Reclamação'), (2, 'Elogio'), (3, NULL), (4, 'Denúncia')) AS visit(step, selected_type)
    JOIN $denormalize_star AS cases ON selected_type IS NULL OR selected_type = tipo_manifestacao
)
SELECT 0 AS step, NULL::VARCHAR AS selected_type, * FROM $dashboard_overview
UNION ALL BY NAME (
    SELECT step, selected_type, 'selected_agencies' AS panel, nome_orgao AS label, count(*) AS amount,
           row_number() OVER (PARTITION BY step ORDER BY count(*) DESC, nome_orgao)::INT AS position
    FROM selected
    WHERE nome_orgao IS NOT NULL
    GROUP BY step, selected_type, nome_orgao
    QUALIFY position <= 10
)
UNION ALL BY NAME
SELECT step, selected_type, 'selected_cases' AS panel, quantidade AS amount,
       tipo_manifestacao, nome_orgao, assunto
FROM selected
