SELECT sk_tipo, sk_orgao, sk_safety, sk_tempo, assunto, quantidade, ingested_at,
       CASE WHEN ingested_at >= '2024-02-10' AND ingested_at < '2024-04-05' THEN 'archive'
            ELSE 'star'
       END AS stored_in
FROM $published_cases
