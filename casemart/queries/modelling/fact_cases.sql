WITH cases AS (FROM $timed_cases)
SELECT sk_tipo, sk_orgao, sk_safety, sk_tempo, assunto, 1 AS quantidade FROM $keyed_rows
