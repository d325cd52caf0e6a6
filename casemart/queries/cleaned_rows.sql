-- The caller's `labelled` rows with tidy categories, a sentence-case type and no safety lists.
WITH tidy AS (
    SELECT * EXCLUDE (prompt_safety_issues, response_safety_issues) REPLACE (
        trim(regexp_replace(assunto, '${whitespace}+', ' ', 'g'), ' ') AS assunto,
        trim(regexp_replace(nome_orgao, '${whitespace}+', ' ', 'g'), ' ') AS nome_orgao,
        trim(regexp_replace(tipo_manifestacao, '${whitespace}+', ' ', 'g'), ' ')
            AS tipo_manifestacao
    )
    FROM labelled
)
SELECT * REPLACE ($sentence_case_type AS tipo_manifestacao) FROM tidy
