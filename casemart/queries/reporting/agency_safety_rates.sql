WITH flags AS (
    SELECT nome_orgao, prompt_safety_issues_clean <> 'none' AS asked,
           response_safety_issues_clean <> 'none' AS answered
    FROM $published_cases
    WHERE sk_safety IN (SELECT sk_safety FROM pub_dim_safety)
)
SELECT nome_orgao, count(*) AS cases,
       count(*) FILTER (asked AND NOT answered) AS prompt_only,
       count(*) FILTER (answered AND NOT asked) AS response_only,
       count(*) FILTER (asked AND answered) AS both_flagged,
       100 * count(*) FILTER (asked OR answered) / count(*) AS flagged_pct
FROM flags
GROUP BY nome_orgao
