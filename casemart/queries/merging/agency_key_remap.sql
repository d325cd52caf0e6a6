WITH rebuilt AS (SELECT sk_orgao::BIGINT AS new_key, nome_orgao AS name FROM $dim_agency),
paired AS (
    SELECT coalesce(nome_orgao, name) AS nome_orgao, sk_orgao AS old_key, new_key,
           CASE WHEN old_key IS NULL THEN 'added'
                WHEN new_key IS NULL THEN 'dropped'
                WHEN old_key = new_key THEN 'same'
                ELSE 'moved'
           END AS status
    FROM pub_dim_orgao FULL JOIN rebuilt ON nome_orgao IS NOT DISTINCT FROM name
)
SELECT *,
       (SELECT count(*) FROM pub_fato WHERE sk_orgao = old_key) AS old_fact_rows,
       (SELECT name FROM rebuilt WHERE rebuilt.new_key = old_key AND status <> 'same') AS misread_as
FROM paired
