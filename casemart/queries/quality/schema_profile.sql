WITH listed AS (
    SELECT ['case_id', 'enhanced_prompt', 'enhanced_completion', 'assunto', 'completion',
            'nome_orgao', 'prompt', 'tipo_manifestacao', 'prompt_safety_issues',
            'response_safety_issues', '_ingested_at', '_source_file', 'prompt_safety_issues_clean',
            'response_safety_issues_clean'] AS names
)
SELECT position, column_name,
       CASE WHEN column_name = 'case_id' THEN 'bigint' ELSE 'string' END AS data_type,
       (SELECT count(*) FROM raw_cases) AS row_count
FROM (
    SELECT generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name FROM listed
)
