SELECT case_id, _source_file, _ingested_at, tipo_manifestacao, nome_orgao,
       concat_ws(',',
           CASE WHEN tipo_manifestacao IS NULL OR tipo_manifestacao = '' THEN 'no_type' END,
           CASE WHEN nome_orgao IS NULL OR nome_orgao = '' THEN 'no_agency' END,
           CASE WHEN ingested_at IS NULL THEN 'bad_stamp' END
       ) AS reasons
FROM $timed_cases
WHERE reasons <> ''
