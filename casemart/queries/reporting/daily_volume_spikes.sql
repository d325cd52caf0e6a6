WITH daily AS (
    SELECT nome_orgao, ingested_at::DATE AS load_day, count(*) AS cases
    FROM $published_cases
    WHERE nome_orgao IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT own.*, coalesce(sum(earlier.cases), 0) AS total,
           coalesce(sum(earlier.cases * earlier.cases), 0) AS squares
    FROM daily AS own
    LEFT JOIN daily AS earlier
        ON earlier.nome_orgao = own.nome_orgao AND own.load_day - earlier.load_day BETWEEN 1 AND 28
    WHERE own.cases >= 5 AND own.load_day >= (SELECT min(load_day) + 28 FROM daily)
    GROUP BY ALL
)
SELECT nome_orgao, load_day, cases,
       total / 28 AS baseline_mean, sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM judged
WHERE 28 * cases > total
  AND (28 * cases - total) * (28 * cases - total) > 9 * (28 * squares - total * total)
