WITH searched AS (
    SELECT *, list_transform([assunto, prompt, completion], lambda text: coalesce(contains(
        regexp_replace(lower(strip_accents(text)), '${whitespace}+', ' ', 'g'), 'caixa d''agua'
    ), false)) AS found
    FROM raw_cases
)
SELECT case_id, _source_file, assunto,
       found[1] AS in_assunto, found[2] AS in_prompt, found[3] AS in_completion
FROM searched
WHERE list_contains(found, true)
