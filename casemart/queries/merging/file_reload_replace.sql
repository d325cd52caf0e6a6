SELECT case_id, _source_file, _ingested_at, tipo_manifestacao, nome_orgao, assunto
FROM $timed_cases
QUALIFY rank() OVER (PARTITION BY _source_file ORDER BY ingested_at DESC NULLS LAST) = 1
