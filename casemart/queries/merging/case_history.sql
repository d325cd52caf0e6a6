WITH states AS (
    SELECT case_id, tipo_manifestacao, nome_orgao, ingested_at AS valid_from
    FROM $timed_cases
    WHERE ingested_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_id, ingested_at
        ORDER BY tipo_manifestacao DESC NULLS LAST, nome_orgao DESC NULLS LAST
    ) = 1
),
changes AS (
    FROM states
    WINDOW timeline AS (PARTITION BY case_id ORDER BY valid_from)
    QUALIFY row_number() OVER timeline = 1
         OR tipo_manifestacao IS DISTINCT FROM lag(tipo_manifestacao) OVER timeline
         OR nome_orgao IS DISTINCT FROM lag(nome_orgao) OVER timeline
)
SELECT case_id, (row_number() OVER timeline)::INT AS version_no, tipo_manifestacao, nome_orgao,
       valid_from, lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY case_id ORDER BY valid_from)
