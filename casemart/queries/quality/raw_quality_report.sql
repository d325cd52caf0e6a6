SELECT 'total_rows' AS section, '' AS entry, count(*) AS amount FROM raw_cases
UNION ALL SELECT 'total_columns', '', 14
UNION ALL SELECT 'columns', column_name, position FROM $schema_profile
UNION ALL SELECT 'null_counts', * FROM $null_counts
UNION ALL SELECT 'tipo_manifestacao_dist', coalesce(tipo_manifestacao, 'nan'), count(*)
          FROM raw_cases GROUP BY ALL
UNION ALL SELECT 'safety_prompt_dist', * FROM $safety_distribution
