SELECT ingested_at::DATE AS load_day, count(*) AS total_rows,
       count(*) FILTER (coalesce(tipo_manifestacao, '') = '') AS missing_type,
       count(*) FILTER (coalesce(nome_orgao, '') = '') AS missing_agency,
       count(*) FILTER (prompt_safety_issues_clean <> 'none') AS flagged_prompts,
       count(*) FILTER (response_safety_issues_clean <> 'none') AS flagged_responses
FROM $timed_cases
GROUP BY ALL
