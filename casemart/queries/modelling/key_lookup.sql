WITH cases AS (FROM $timed_cases)
SELECT case_id, tipo_manifestacao, nome_orgao, sk_tipo, sk_orgao FROM $keyed_rows
