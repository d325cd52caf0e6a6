WITH totals AS (
    SELECT nome_orgao, count(*) AS cases
    FROM $published_cases WHERE nome_orgao IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER by_volume)::INT AS position, nome_orgao, cases,
       100 * cases / sum(cases) OVER () AS pct,
       100 * sum(cases) OVER by_volume / sum(cases) OVER () AS cumulative_pct
FROM totals
WINDOW by_volume AS (ORDER BY cases DESC, nome_orgao)
