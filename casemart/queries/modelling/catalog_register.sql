WITH declared (table_name, definitions) AS (VALUES
    ('dim_tipo', ['sk_tipo bigint', 'tipo_manifestacao string']),
    ('dim_orgao', ['sk_orgao bigint', 'nome_orgao string']),
    ('dim_safety', ['sk_safety bigint', 'prompt_safety_issues_clean string',
                    'response_safety_issues_clean string']),
    ('dim_tempo', ['sk_tempo bigint', 'ingested_at timestamp', 'ano int', 'mes int', 'dia int',
                   'dia_semana int']),
    ('fato_manifestacoes', ['sk_tipo bigint', 'sk_orgao bigint', 'sk_safety bigint',
                            'sk_tempo bigint', 'assunto string', 'quantidade int'])
),
listed AS (
    SELECT table_name, generate_subscripts(definitions, 1)::INT AS position,
           string_split(unnest(definitions), ' ') AS parts
    FROM declared
)
SELECT table_name, position, parts[1] AS column_name, parts[2] AS data_type, row_count
FROM listed JOIN $star_sink USING (table_name)
