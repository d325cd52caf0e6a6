SELECT 1 AS position, 'Todos' AS label
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY tipo_manifestacao))::INT, tipo_manifestacao
FROM $volume_by_type
