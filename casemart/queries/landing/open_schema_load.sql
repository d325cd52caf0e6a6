WITH labelled AS (
    SELECT scanned.*, header, cells
    FROM $csv_scan AS scanned JOIN $accepted_records USING (upload_id, record_no)
),
named AS (
    SELECT tipo_manifestacao, header, cells, unnest(list_distinct(header)) AS column_name
    FROM $cleaned_rows
)
SELECT column_name, cells[list_position(header, column_name)] AS column_value, tipo_manifestacao,
       count(*) AS records
FROM named
WHERE column_value IS NOT NULL AND column_name NOT IN (
    'enhanced_prompt', 'enhanced_completion', 'assunto', 'completion', 'nome_orgao', 'prompt',
    'tipo_manifestacao', 'prompt_safety_issues', 'response_safety_issues'
)
GROUP BY ALL
