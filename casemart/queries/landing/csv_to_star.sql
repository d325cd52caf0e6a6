WITH labelled AS (
    FROM $raw_stage WHERE upload_id IN (SELECT upload_id FROM $judged_uploads WHERE star_ready)
),
cases AS (SELECT *, TIMESTAMP '2026-06-01 03:00:00.25' AS ingested_at FROM $cleaned_rows)
SELECT sk_tipo, tipo_manifestacao, sk_orgao, nome_orgao,
       sk_safety, prompt_safety_issues_clean, response_safety_issues_clean,
       sk_tempo, ingested_at, assunto, 1 AS quantidade
FROM $keyed_rows
