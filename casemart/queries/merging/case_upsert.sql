SELECT case_id, tipo_manifestacao, nome_orgao, assunto,
       prompt_safety_issues_clean, response_safety_issues_clean, ingested_at,
       min(ingested_at) OVER (PARTITION BY case_id) AS first_ingested_at
FROM $timed_cases
QUALIFY row_number() OVER (
    PARTITION BY case_id
    ORDER BY ingested_at DESC NULLS LAST, tipo_manifestacao DESC NULLS LAST,
             nome_orgao DESC NULLS LAST, assunto DESC NULLS LAST,
             prompt_safety_issues_clean DESC, response_safety_issues_clean DESC
) = 1
