SELECT case_id, _source_file, _ingested_at, $stamp_instant AS ingested_at,
       [enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt,
        tipo_manifestacao, prompt_safety_issues, response_safety_issues] AS content
FROM raw_cases
