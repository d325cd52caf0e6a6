WITH trusted AS (FROM $trusted_stage),
listed AS (
    SELECT list(column_name ORDER BY position) || ['_transformed_at'] AS names
    FROM $schema_profile
    WHERE NOT ends_with(column_name, '_issues')
)
SELECT 'total_rows' AS section, '' AS entry, count(*) AS amount FROM trusted
UNION ALL SELECT 'columns', unnest(names), generate_subscripts(names, 1) FROM listed
UNION ALL SELECT 'null_counts', *
          FROM (SELECT count(*) - count(COLUMNS(*)) FROM trusted)
          UNPIVOT (amount FOR entry IN (COLUMNS(*)))
UNION ALL SELECT 'tipo_manifestacao_dist', tipo_manifestacao, count(*)
          FROM trusted WHERE tipo_manifestacao IS NOT NULL GROUP BY ALL
UNION ALL (SELECT 'nome_orgao_top10', nome_orgao, count(*)
           FROM trusted WHERE nome_orgao IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
