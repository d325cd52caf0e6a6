WITH sides AS (
    SELECT ingested_at, tipo_manifestacao, nome_orgao, false AS is_new FROM $published_cases
    UNION ALL
    SELECT ingested_at, tipo_manifestacao, nome_orgao, true FROM $timed_cases
)
SELECT date_trunc('month', ingested_at)::DATE AS month_start, tipo_manifestacao, nome_orgao,
       count(*) FILTER (NOT is_new) AS old_cases,
       count(*) FILTER (is_new) AS new_cases,
       count(*) AS cases,
       CASE WHEN old_cases = 0 THEN 'inserted' WHEN new_cases = 0 THEN 'kept' ELSE 'updated' END
           AS merge_action
FROM sides
GROUP BY 1, 2, 3
