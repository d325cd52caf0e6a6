WITH types AS (SELECT tipo_manifestacao, min(sk_tipo) AS sk_tipo FROM pub_dim_tipo GROUP BY ALL),
agencies AS (SELECT nome_orgao, min(sk_orgao) AS sk_orgao FROM pub_dim_orgao GROUP BY ALL),
pairs AS (SELECT COLUMNS('_clean'), min(sk_safety) AS sk_safety FROM pub_dim_safety GROUP BY ALL),
instants AS (
    SELECT make_timestamp(epoch_us(ingested_at)) AS ingested_at, min(sk_tempo) AS sk_tempo
    FROM pub_dim_tempo
    GROUP BY ALL
),
last_keys AS (
    SELECT coalesce(max(COLUMNS('sk_')), 0)
    FROM (FROM pub_fato UNION ALL BY NAME FROM pub_dim_tipo UNION ALL BY NAME FROM pub_dim_orgao
          UNION ALL BY NAME FROM pub_dim_safety UNION ALL BY NAME FROM pub_dim_tempo)
),
numbered AS (
    SELECT *,
           (SELECT sk_tipo FROM last_keys) + dense_rank() OVER (
               PARTITION BY sk_tipo ORDER BY tipo_manifestacao NULLS LAST
           ) AS new_tipo,
           (SELECT sk_orgao FROM last_keys) + dense_rank() OVER (
               PARTITION BY sk_orgao ORDER BY nome_orgao NULLS LAST
           ) AS new_orgao,
           (SELECT sk_safety FROM last_keys) + dense_rank() OVER (
               PARTITION BY sk_safety
               ORDER BY prompt_safety_issues_clean, response_safety_issues_clean
           ) AS new_safety,
           (SELECT sk_tempo FROM last_keys) + dense_rank() OVER (
               PARTITION BY sk_tempo ORDER BY ingested_at NULLS LAST
           ) AS new_tempo
    FROM $timed_cases
    LEFT JOIN types USING (tipo_manifestacao)
    LEFT JOIN agencies USING (nome_orgao)
    LEFT JOIN pairs USING (prompt_safety_issues_clean, response_safety_issues_clean)
    LEFT JOIN instants USING (ingested_at)
)
SELECT *, false AS is_new FROM pub_fato
UNION ALL
SELECT CASE WHEN tipo_manifestacao IS NOT NULL THEN coalesce(sk_tipo, new_tipo) END,
       CASE WHEN nome_orgao IS NOT NULL THEN coalesce(sk_orgao, new_orgao) END,
       coalesce(sk_safety, new_safety),
       CASE WHEN ingested_at IS NOT NULL THEN coalesce(sk_tempo, new_tempo) END,
       assunto, 1, true
FROM numbered
