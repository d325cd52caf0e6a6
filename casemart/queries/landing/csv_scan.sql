SELECT upload_id, record_no,
       cells[list_position(header, 'enhanced_prompt')] AS enhanced_prompt,
       cells[list_position(header, 'enhanced_completion')] AS enhanced_completion,
       cells[list_position(header, 'assunto')] AS assunto,
       cells[list_position(header, 'completion')] AS completion,
       cells[list_position(header, 'nome_orgao')] AS nome_orgao,
       cells[list_position(header, 'prompt')] AS prompt,
       cells[list_position(header, 'tipo_manifestacao')] AS tipo_manifestacao,
       cells[list_position(header, 'prompt_safety_issues')] AS prompt_safety_issues,
       cells[list_position(header, 'response_safety_issues')] AS response_safety_issues
FROM $accepted_records
