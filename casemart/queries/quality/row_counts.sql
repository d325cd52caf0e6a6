SELECT 'raw_cases' AS table_name, count(*) AS row_count FROM raw_cases
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
UNION ALL SELECT 'arrival_events', count(*) FROM arrival_events
UNION ALL SELECT 'pub_fato', count(*) FROM pub_fato
UNION ALL SELECT 'pub_dim_tipo', count(*) FROM pub_dim_tipo
UNION ALL SELECT 'pub_dim_orgao', count(*) FROM pub_dim_orgao
UNION ALL SELECT 'pub_dim_safety', count(*) FROM pub_dim_safety
UNION ALL SELECT 'pub_dim_tempo', count(*) FROM pub_dim_tempo
