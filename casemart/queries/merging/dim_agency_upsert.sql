WITH incoming AS (
    SELECT nome_orgao, count(*) AS cases
    FROM $trusted_layer WHERE nome_orgao IS NOT NULL GROUP BY ALL
),
last_key AS (
    SELECT coalesce(max(sk_orgao), 0)
    FROM (SELECT sk_orgao FROM pub_dim_orgao UNION ALL SELECT sk_orgao FROM pub_fato)
)
SELECT sk_orgao, nome_orgao, false AS is_new, coalesce(cases, 0) AS incoming_rows
FROM pub_dim_orgao LEFT JOIN incoming USING (nome_orgao)
UNION ALL
SELECT (FROM last_key) + row_number() OVER (ORDER BY nome_orgao), nome_orgao, true, cases
FROM incoming ANTI JOIN pub_dim_orgao USING (nome_orgao)
