WITH cases AS (FROM $timed_cases)
SELECT tipo_manifestacao, nome_orgao, prompt_safety_issues_clean, response_safety_issues_clean,
       ingested_at, member_of
FROM (
    SELECT 'dim_tipo' AS member_of, tipo_manifestacao FROM cases
    UNION BY NAME SELECT 'dim_orgao' AS member_of, nome_orgao FROM cases
    UNION BY NAME SELECT 'dim_safety' AS member_of, COLUMNS('_clean') FROM cases
    UNION BY NAME SELECT 'dim_tempo' AS member_of, ingested_at FROM cases
)
