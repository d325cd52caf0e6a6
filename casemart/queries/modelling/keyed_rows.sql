-- The rows of the caller's `cases` with the keys of a star built from them alone.
SELECT *,
       CASE WHEN tipo_manifestacao IS NOT NULL
            THEN dense_rank() OVER (ORDER BY tipo_manifestacao NULLS FIRST) END::INT AS sk_tipo,
       CASE WHEN nome_orgao IS NOT NULL
            THEN dense_rank() OVER (ORDER BY nome_orgao NULLS FIRST) END::INT AS sk_orgao,
       dense_rank() OVER (ORDER BY prompt_safety_issues_clean, response_safety_issues_clean)::INT
           AS sk_safety,
       CASE WHEN ingested_at IS NOT NULL
            THEN dense_rank() OVER (ORDER BY ingested_at NULLS FIRST) END::INT AS sk_tempo
FROM cases
