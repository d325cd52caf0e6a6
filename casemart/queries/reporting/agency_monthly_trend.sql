WITH months AS (
    SELECT nome_orgao, date_trunc('month', ingested_at)::DATE AS month_start, count(*) AS cases
    FROM $published_cases
    WHERE nome_orgao IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY ALL
)
SELECT own.*,
       coalesce(earlier.cases, 0) AS previous_cases,
       100 * (own.cases - earlier.cases) / earlier.cases AS change_pct,
       sum(own.cases) OVER (PARTITION BY own.nome_orgao ORDER BY own.month_start)::BIGINT
           AS running_cases,
       rank() OVER (PARTITION BY own.month_start ORDER BY own.cases DESC)::INT AS month_rank
FROM months AS own
LEFT JOIN months AS earlier
    ON earlier.nome_orgao = own.nome_orgao
    AND earlier.month_start + INTERVAL 1 MONTH = own.month_start
